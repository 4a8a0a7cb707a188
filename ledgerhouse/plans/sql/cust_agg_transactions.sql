WITH held AS (
    SELECT * FROM ${month_end_customers} NATURAL JOIN ${month_end_cust_acct} NATURAL JOIN ${month_end_accounts}
    WHERE is_actv = 'Y' AND retail_acct = 'Y'
), posted AS (
    SELECT *, date_trunc('month', tran_date)::DATE AS snp_dt_mth_prtn FROM raw_transactions
)
SELECT snp_dt_mth_prtn, cust_id, cust_name, cust_no, count(DISTINCT acct_id) AS total_active_accounts,
       count(tran_id) FILTER (tran_type = 'Debit') AS debit_trans_count,
       coalesce(sum(amount) FILTER (tran_type = 'Debit'), 0) AS debit_amount,
       count(tran_id) FILTER (tran_type = 'Credit') AS credit_trans_count,
       coalesce(sum(amount) FILTER (tran_type = 'Credit'), 0) AS credit_amount
FROM held LEFT JOIN posted USING (snp_dt_mth_prtn, acct_id) GROUP BY ALL
