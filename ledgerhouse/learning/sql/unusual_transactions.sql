WITH payments AS (FROM ${debits_and_credits} WHERE finite_amount > 0 AND year(tran_date) = 2024),
profiles AS (
    SELECT acct_id, tran_type, count(*) AS history_count, avg(ln(amount)) AS centre, stddev_samp(ln(amount)) AS spread
    FROM payments WHERE month(tran_date) < 12 GROUP BY ALL HAVING history_count >= 10 AND spread >= 0.01
)
SELECT tran_id, acct_id, tran_type, amount, history_count, exp(centre) AS typical_amount,
       (ln(amount) - centre) / spread AS score
FROM payments JOIN profiles USING (acct_id, tran_type) WHERE month(tran_date) = 12 AND score > 3
