SELECT t.*, a.record_date AS acct_valid_from, product, sub_product, is_actv, retail_acct
FROM raw_transactions t LEFT JOIN ${dim_accounts_initial_load} a
  ON a.acct_id = t.acct_id AND tran_date BETWEEN valid_from AND valid_to
