WITH known AS (
    SELECT t.*, month_end AS known_on FROM ${daily_transactions} t JOIN ${reporting_months} ON record_date <= month_end
    QUALIFY record_date = max(record_date) OVER (PARTITION BY tran_id, month_end)
)
SELECT known_on, date_trunc('month', tran_date)::DATE AS snp_dt_mth_prtn, tran_type, count(*) AS total_trans_count,
       sum(if(isfinite(amount), amount, 0)) AS total_amount
FROM known WHERE tran_date BETWEEN DATE '2024-01-01' AND known_on AND tran_type IN ('Debit', 'Credit') GROUP BY ALL
