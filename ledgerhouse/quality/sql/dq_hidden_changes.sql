WITH versions(table_name, key_value, record_date, row_hash, tracked) AS (
    SELECT 'dim_customers', cust_id, record_date, row_hash, [cust_no, cust_name, cust_join_date::VARCHAR]
    FROM ${dim_customers_initial_load} WHERE valid_from <= valid_to
    UNION ALL
    SELECT 'dim_accounts', acct_id, record_date, row_hash,
           [acct_no, product, sub_product, is_actv, retail_acct, holding_type, acct_open_date::VARCHAR]
    FROM ${dim_accounts_initial_load} WHERE valid_from <= valid_to
), changes AS (
    SELECT *, row_hash = lag(row_hash) OVER in_order AS hidden FROM versions WHERE key_value IS NOT NULL
    WINDOW in_order AS (PARTITION BY table_name, key_value ORDER BY record_date)
    QUALIFY hidden IS NOT NULL AND tracked IS DISTINCT FROM lag(tracked) OVER in_order
)
SELECT table_name, record_date, count(*) AS changed_keys, count(*) FILTER (hidden) AS hidden_keys,
       min(key_value) FILTER (hidden) AS first_hidden_key
FROM changes GROUP BY ALL
