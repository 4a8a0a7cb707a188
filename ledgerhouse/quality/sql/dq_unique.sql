WITH tested(check_name, record_date, key_value, key_value_2, whole_row) AS (
    SELECT 'customers.cust_id', record_date, cust_id, NULL, to_json(t) FROM raw_customers t
    UNION ALL SELECT 'customers.cust_no', record_date, cust_no, NULL, to_json(t) FROM raw_customers t
    UNION ALL SELECT 'accounts.acct_id', record_date, acct_id, NULL, to_json(t) FROM raw_accounts t
    UNION ALL SELECT 'accounts.acct_no', record_date, acct_no, NULL, to_json(t) FROM raw_accounts t
    UNION ALL SELECT 'transactions.tran_id', record_date, tran_id, NULL, to_json(t)
              FROM (SELECT * REPLACE (amount + 0 AS amount) FROM raw_transactions) t
    UNION ALL SELECT 'cust_acct.link', record_date, cust_id, acct_id, to_json(t) FROM raw_cust_acct t
        WHERE acct_id IS NOT NULL
)
SELECT check_name, record_date, key_value, key_value_2, count(*) AS row_count,
    count(DISTINCT whole_row) AS distinct_rows
FROM tested WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
