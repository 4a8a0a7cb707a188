SELECT snp_dt_mth_prtn, cust_id, acct_id
FROM ${bridge_cust_acct_initial_load}
JOIN ${reporting_months} ON month_end BETWEEN valid_from AND valid_to - 1
