SELECT *, date_trunc('month', tran_date)::DATE AS snp_dt_mth_prtn,
       CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS finite_amount
FROM ${latest_transactions} WHERE tran_type IN ('Debit', 'Credit')
