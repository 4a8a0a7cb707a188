WITH written (report_name, snp_dt_mth_prtn, amount) AS (
    SELECT 'top_customers_by_month', snp_dt_mth_prtn, debit_amount FROM ${top_customers_by_month}
    UNION ALL SELECT 'customer_debit_trend', snp_dt_mth_prtn, debit_amount FROM ${customer_debit_trend}
    UNION ALL SELECT 'mart_reconciliation', snp_dt_mth_prtn, mart_amount FROM ${mart_reconciliation}
)
SELECT run_no, report_name, snp_dt_mth_prtn, count(*) AS row_count,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS control_total
FROM (SELECT *, unnest([1, 2]) AS run_no FROM written)
WHERE run_no = 2 OR month(snp_dt_mth_prtn) < 12 GROUP BY ALL
