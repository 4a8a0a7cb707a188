WITH landed AS MATERIALIZED ${landed_rows},
raw_customers AS (FROM raw_customers UNION ALL BY NAME FROM landed WHERE feed = 'customers'),
raw_accounts AS (FROM raw_accounts UNION ALL BY NAME FROM landed WHERE feed = 'accounts'),
raw_cust_acct AS (FROM raw_cust_acct UNION ALL BY NAME FROM landed WHERE feed = 'cust_acct'),
raw_transactions AS (
    FROM raw_transactions
    UNION ALL SELECT record_date, tran_id, acct_id, tran_type, amount, tran_date FROM landed WHERE feed = 'transactions'
)
SELECT * FROM ${cust_agg_transactions} WHERE snp_dt_mth_prtn = DATE '2024-12-01'
