WITH holdings AS (
    SELECT cust_id, acct_id FROM ${daily_links} NATURAL JOIN ${daily_accounts}
    WHERE record_date = DATE '2024-12-31' AND is_actv = 'Y' AND retail_acct = 'Y'
)
SELECT date_trunc('month', tran_date)::DATE AS snp_dt_mth_prtn, cust_id,
       count(tran_id) FILTER (tran_type = 'Debit') AS debit_trans_count,
       coalesce(sum(amount) FILTER (tran_type = 'Debit'), 0) AS debit_amount,
       count(tran_id) FILTER (tran_type = 'Credit') AS credit_trans_count,
       coalesce(sum(amount) FILTER (tran_type = 'Credit'), 0) AS credit_amount
FROM raw_transactions JOIN holdings USING (acct_id)
WHERE tran_date IS NOT NULL AND tran_type IN ('Debit', 'Credit') GROUP BY ALL
