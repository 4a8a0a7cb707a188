WITH days AS (
    SELECT acct_id, tran_date, sum(if(tran_type = 'Credit', cents, 0))::DECIMAL(28, 2) AS credit_amount,
           sum(if(tran_type = 'Debit', cents, 0))::DECIMAL(28, 2) AS debit_amount
    FROM (SELECT *, try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS cents FROM ${debits_and_credits})
    WHERE acct_id IS NOT NULL AND tran_date IS NOT NULL AND abs(amount) < 1e15 GROUP BY ALL
)
SELECT *, sum(credit_amount - debit_amount)
    OVER (PARTITION BY acct_id ORDER BY tran_date)::DECIMAL(28, 2) AS running_net
FROM days
