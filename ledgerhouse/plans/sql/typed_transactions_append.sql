SELECT * EXCLUDE (record_date) FROM raw_transactions WHERE record_date < DATE '2024-07-01'
UNION ALL
SELECT * EXCLUDE (record_date) FROM raw_transactions
