SELECT make_date(2024, number, 1) AS snp_dt_mth_prtn, last_day(snp_dt_mth_prtn) AS month_end
FROM range(1, 13) AS months(number)
