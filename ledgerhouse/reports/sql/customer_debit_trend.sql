WITH mart AS MATERIALIZED ${cust_agg_transactions},
pairs AS (
    SELECT later.snp_dt_mth_prtn, cust_id, later.debit_amount, earlier.debit_amount AS earlier_debit,
           month(later.snp_dt_mth_prtn) - month(earlier.snp_dt_mth_prtn) AS months_back
    FROM mart later JOIN mart earlier USING (cust_id) WHERE months_back >= 0
)
SELECT snp_dt_mth_prtn, cust_id, debit_amount, max(earlier_debit) FILTER (months_back = 1) AS previous_debit,
       avg(earlier_debit) FILTER (months_back <= 2) AS mean_debit_3m, sum(earlier_debit) AS year_to_date_debit
FROM pairs GROUP BY ALL
