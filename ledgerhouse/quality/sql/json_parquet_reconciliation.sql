WITH raw_transactions AS (FROM raw_transactions WHERE record_date >= DATE '2024-10-01'),
raw_transactions_json AS (FROM raw_transactions_json WHERE landed_at >= TIMESTAMP '2024-10-01'),
compared AS (
    SELECT coalesce(tran_id, transaction_id) AS id, j.amount AS json_amount, p.amount AS parquet_amount,
           CASE WHEN tran_id IS NULL THEN 'json_only' WHEN transaction_id IS NULL THEN 'parquet_only'
                ELSE 'differs' END AS outcome,
           concat_ws(',',
               CASE WHEN account_id IS DISTINCT FROM acct_id THEN 'acct_id' END,
               CASE WHEN transaction_type IS DISTINCT FROM tran_type THEN 'tran_type' END,
               CASE WHEN (abs(j.amount - p.amount) < 0.005 OR j.amount IS NULL AND p.amount IS NULL) IS NOT TRUE
                    THEN 'amount' END,
               CASE WHEN transaction_date IS DISTINCT FROM tran_date THEN 'tran_date' END
           ) AS differing
    FROM ${stg_transactions_upsert} j FULL JOIN ${latest_transactions} p ON transaction_id = tran_id
)
SELECT id AS tran_id, outcome, CASE WHEN outcome = 'differs' THEN differing END AS differing_fields,
       json_amount, parquet_amount
FROM compared WHERE outcome <> 'differs' OR differing <> ''
