SELECT snp_dt_mth_prtn, tran_type, tran_id, acct_id, amount, tran_date, count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 50) AS sample_weight
FROM ${debits_and_credits} WHERE year(tran_date) = 2024
WINDOW stratum AS (PARTITION BY snp_dt_mth_prtn, tran_type)
QUALIFY row_number() OVER (stratum ORDER BY md5(tran_id), tran_id) <= 50
