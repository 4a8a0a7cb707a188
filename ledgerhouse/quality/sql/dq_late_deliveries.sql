SELECT snp_dt_mth_prtn, tran_type, count(*) AS row_count, count(*) FILTER (record_date > month_end + 6) AS late_rows,
       coalesce(sum(amount) FILTER (record_date > month_end + 6 AND isfinite(amount)), 0) AS late_amount,
       max(record_date) AS last_delivered
FROM raw_transactions JOIN ${reporting_months} ON tran_date BETWEEN snp_dt_mth_prtn AND month_end
WHERE tran_type IN ('Debit', 'Credit') GROUP BY ALL
