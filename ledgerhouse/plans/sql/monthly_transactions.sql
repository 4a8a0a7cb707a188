SELECT * FROM ${transaction_totals} WHERE snp_dt_mth_prtn = DATE '2024-12-01'
