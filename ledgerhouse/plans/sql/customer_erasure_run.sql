WITH departed AS (
    SELECT cust_id AS erased_id FROM raw_customers GROUP BY cust_id HAVING max(record_date) < DATE '2024-07-01'
), stored (table_name, day, cust_id) AS (
    SELECT unnest(['customers', 'dim_customers']), record_date, cust_id FROM raw_customers
    UNION ALL SELECT unnest(['cust_acct', 'bridge_cust_acct']), record_date, cust_id FROM raw_cust_acct
    UNION ALL SELECT 'monthly_customers', snp_dt_mth_prtn, cust_id FROM ${month_end_customers}
    UNION ALL SELECT 'monthly_cust_acct', snp_dt_mth_prtn, cust_id FROM ${month_end_cust_acct}
    UNION ALL SELECT 'cust_agg_transactions', snp_dt_mth_prtn, cust_id FROM ${cust_agg_transactions}
)
SELECT table_name, date_trunc('month', day)::DATE AS month_start, count(DISTINCT erased_id) AS erased_customers,
       count(erased_id) AS rows_erased, count(*) - count(erased_id) AS rows_left
FROM stored LEFT JOIN departed ON cust_id = erased_id GROUP BY ALL
