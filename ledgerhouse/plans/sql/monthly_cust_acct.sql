SELECT * FROM ${month_end_cust_acct} WHERE snp_dt_mth_prtn = DATE '2024-12-01'
