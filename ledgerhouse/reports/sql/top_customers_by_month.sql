SELECT snp_dt_mth_prtn, row_number() OVER (months ORDER BY round(debit_amount, 2) DESC, cust_id)::INTEGER AS rank_no,
       cust_id, cust_name, debit_trans_count, debit_amount, debit_amount / sum(debit_amount) OVER months AS debit_share
FROM ${cust_agg_transactions} WHERE isfinite(debit_amount) AND round(debit_amount, 2) > 0
WINDOW months AS (PARTITION BY snp_dt_mth_prtn)
QUALIFY rank_no <= 10
