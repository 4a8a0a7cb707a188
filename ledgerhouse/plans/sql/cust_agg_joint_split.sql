WITH holders AS (
    SELECT snp_dt_mth_prtn, acct_id, cust_id
    FROM ${reporting_months} JOIN ${snapshots_in_force} ON day = month_end JOIN ${daily_links} ON record_date = links_on
), shares AS (
    SELECT snp_dt_mth_prtn, cust_id, tran_type, amount / count(*) OVER (PARTITION BY tran_id) AS part
    FROM ${debits_and_credits} LEFT JOIN holders USING (snp_dt_mth_prtn, acct_id)
    WHERE year(tran_date) = 2024 AND isfinite(amount)
)
SELECT snp_dt_mth_prtn, cust_id, sum(if(tran_type = 'Debit', part, 0)) AS debit_amount,
       sum(if(tran_type = 'Credit', part, 0)) AS credit_amount
FROM shares GROUP BY ALL
