SELECT snp_dt_mth_prtn, acct_id, acct_no, product, sub_product, is_actv, retail_acct, holding_type, acct_open_date
FROM ${dim_accounts_replay} JOIN ${reporting_months} ON month_end BETWEEN valid_from AND valid_to - 1
WHERE delete_flag = 0
