WITH in_time AS (
    WITH raw_transactions AS (FROM raw_transactions WHERE record_date <= DATE '2024-11-30') FROM ${transaction_totals}
), reload AS (
    FROM ${transaction_totals} WHERE snp_dt_mth_prtn = DATE '2024-11-01'
)
SELECT *, 1 AS load_no FROM in_time WHERE snp_dt_mth_prtn = DATE '2024-10-01'
UNION ALL
SELECT *, 2 FROM in_time ANTI JOIN reload USING (acct_id, tran_type) WHERE snp_dt_mth_prtn = DATE '2024-11-01'
UNION ALL
SELECT *, 3 FROM reload
