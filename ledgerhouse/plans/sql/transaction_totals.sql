SELECT date_trunc('month', tran_date)::DATE AS snp_dt_mth_prtn, acct_id, tran_type,
       count(tran_id) AS total_trans_count, sum(amount) AS total_amount
FROM raw_transactions WHERE tran_date IS NOT NULL GROUP BY ALL
