SELECT (3 - grouping(snp_dt_mth_prtn) - grouping(product) - grouping(sub_product))::INTEGER AS rollup_level,
       snp_dt_mth_prtn, product, sub_product, count(DISTINCT t.acct_id) AS transacting_accounts,
       count(*) FILTER (tran_type = 'Debit') AS debit_trans_count,
       sum(if(tran_type = 'Debit', finite_amount, 0)) AS debit_amount,
       count(*) FILTER (tran_type = 'Credit') AS credit_trans_count,
       sum(if(tran_type = 'Credit', finite_amount, 0)) AS credit_amount
FROM ${debits_and_credits} t LEFT JOIN ${dim_accounts_initial_load} a
  ON a.acct_id = t.acct_id AND last_day(tran_date) BETWEEN valid_from AND valid_to
WHERE year(tran_date) = 2024
GROUP BY ROLLUP (snp_dt_mth_prtn, product, sub_product) HAVING count(*) > 0
