SELECT * FROM ${month_end_accounts} WHERE snp_dt_mth_prtn = DATE '2024-12-01'
