SELECT a.acct_id, if(tran_date < acct_open_date, 'before_opening', 'not_active') AS problem,
       count(*) AS total_trans_count, sum(finite_amount) AS total_amount,
       min(tran_date) AS first_posted, max(tran_date) AS last_posted
FROM ${debits_and_credits} t JOIN ${dim_accounts_initial_load} a
  ON a.acct_id = t.acct_id AND tran_date BETWEEN valid_from AND valid_to
WHERE year(tran_date) = 2024 AND (tran_date < acct_open_date OR is_actv IS DISTINCT FROM 'Y')
GROUP BY ALL
