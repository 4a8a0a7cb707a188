-- Every key is a date and two texts; a table with one id has the empty text as its second.
WITH months (table_name, day, first_id, second_id) AS (
    SELECT 'monthly_customers', snp_dt_mth_prtn, cust_id, '' FROM ${month_end_customers}
    UNION ALL SELECT 'monthly_accounts', snp_dt_mth_prtn, acct_id, '' FROM ${month_end_accounts}
    UNION ALL SELECT 'monthly_cust_acct', snp_dt_mth_prtn, cust_id, acct_id FROM ${month_end_cust_acct}
    UNION ALL SELECT 'monthly_transactions', snp_dt_mth_prtn, acct_id, tran_type FROM ${transaction_totals}
    UNION ALL SELECT 'cust_agg_transactions', snp_dt_mth_prtn, cust_id, '' FROM ${cust_agg_transactions}
), stored AS (
    FROM months WHERE day IN (DATE '2024-11-01', DATE '2024-12-01')
    UNION ALL FROM months WHERE day = DATE '2024-12-01' AND (first_id IS NULL OR second_id IS NULL)
    UNION ALL SELECT 'dim_customers', record_date, cust_id, '' FROM raw_customers
    UNION ALL SELECT 'dim_accounts', record_date, acct_id, '' FROM raw_accounts
    UNION ALL SELECT 'bridge_cust_acct', record_date, cust_id, acct_id FROM raw_cust_acct
    UNION ALL SELECT 'fact_transactions', record_date, tran_id, '' FROM raw_transactions
), per_key AS (
    SELECT table_name, count(*) AS size, day IS NULL OR first_id IS NULL OR second_id IS NULL AS has_null
    FROM stored GROUP BY table_name, day, first_id, second_id
    UNION ALL SELECT unnest([
        'dim_customers', 'dim_accounts', 'bridge_cust_acct', 'fact_transactions', 'monthly_customers',
        'monthly_accounts', 'monthly_cust_acct', 'monthly_transactions', 'cust_agg_transactions'
    ]), 0, false
)
SELECT table_name, sum(size)::BIGINT AS row_count, sum(if(has_null, size, 0))::BIGINT AS null_key_rows,
       count(*) FILTER (size > 1 AND NOT has_null) AS repeated_keys,
       sum(if(size > 1 AND NOT has_null, size, 0))::BIGINT AS repeated_rows,
       null_key_rows = 0 AND repeated_keys = 0 AS passed
FROM per_key GROUP BY table_name
