SELECT 'parquet' AS origin, tran_id, acct_id, tran_type, amount, tran_date, record_date FROM raw_transactions
UNION ALL
SELECT 'json', transaction_id, account_id, transaction_type, amount::VARCHAR::DOUBLE, transaction_date, NULL
FROM ${stg_transactions}
