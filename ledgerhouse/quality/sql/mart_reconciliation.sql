WITH holders AS (
    SELECT snp_dt_mth_prtn, acct_id, count(*) AS holder_count
    FROM ${month_end_cust_acct} NATURAL JOIN ${month_end_customers} GROUP BY ALL
), posted AS (
    SELECT date_trunc('month', tran_date)::DATE AS snp_dt_mth_prtn, acct_id, tran_type,
           if(isfinite(amount), amount, 0) AS amount
    FROM raw_transactions WHERE year(tran_date) = 2024
), judged AS (
    SELECT *, CASE WHEN coalesce(tran_type, '') NOT IN ('Debit', 'Credit') THEN 'other_type'
                   WHEN known IS NULL THEN 'unknown_account'
                   WHEN (is_actv = 'Y' AND retail_acct = 'Y') IS NOT TRUE THEN 'not_active_retail'
                   WHEN holder_count IS NULL THEN 'no_holder'
                   ELSE 'reported' END AS outcome
    FROM posted
    LEFT JOIN (SELECT *, true AS known FROM ${month_end_accounts}) USING (snp_dt_mth_prtn, acct_id)
    LEFT JOIN holders USING (snp_dt_mth_prtn, acct_id)
)
SELECT snp_dt_mth_prtn, outcome, count(*) AS row_count, sum(amount) AS total_amount,
       sum(if(outcome = 'reported', amount * holder_count, 0)) AS mart_amount
FROM judged GROUP BY ALL
