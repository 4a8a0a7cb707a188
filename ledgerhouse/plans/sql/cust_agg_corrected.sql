WITH held AS (
    SELECT snp_dt_mth_prtn, c.cust_id, cust_name, cust_no, a.acct_id
    FROM ${reporting_months} JOIN ${snapshots_in_force} ON day = month_end
    JOIN ${daily_links} l ON l.record_date = links_on
    JOIN ${daily_customers} c ON c.record_date = customers_on AND c.cust_id = l.cust_id
    JOIN ${daily_accounts} a ON a.record_date = accounts_on AND a.acct_id = l.acct_id
    WHERE is_actv = 'Y' AND retail_acct = 'Y'
)
SELECT snp_dt_mth_prtn, cust_id, cust_name, cust_no, count(DISTINCT acct_id) AS total_active_accounts,
       count(*) FILTER (tran_type = 'Debit') AS debit_trans_count,
       coalesce(sum(finite_amount) FILTER (tran_type = 'Debit'), 0) AS debit_amount,
       count(*) FILTER (tran_type = 'Credit') AS credit_trans_count,
       coalesce(sum(finite_amount) FILTER (tran_type = 'Credit'), 0) AS credit_amount
FROM held LEFT JOIN ${debits_and_credits} USING (snp_dt_mth_prtn, acct_id) GROUP BY ALL
