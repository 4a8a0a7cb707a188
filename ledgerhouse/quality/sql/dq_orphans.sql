WITH orphans(check_name, missing_id, record_date) AS (
    SELECT 'transactions.acct_id', acct_id, record_date FROM raw_transactions ANTI JOIN raw_accounts USING (acct_id)
    UNION ALL SELECT 'cust_acct.acct_id', acct_id, record_date FROM raw_cust_acct ANTI JOIN raw_accounts USING (acct_id)
    UNION ALL SELECT 'cust_acct.cust_id', cust_id, record_date
        FROM raw_cust_acct ANTI JOIN raw_customers USING (cust_id)
)
SELECT check_name, missing_id, count(*) AS row_count, min(record_date) AS first_seen, max(record_date) AS last_seen
FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
