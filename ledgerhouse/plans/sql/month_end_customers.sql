SELECT snp_dt_mth_prtn, cust_id, cust_no, cust_name, cust_join_date
FROM ${dim_customers_initial_load}
JOIN ${reporting_months} ON month_end BETWEEN valid_from AND valid_to - 1
