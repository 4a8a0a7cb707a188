SELECT DISTINCT * FROM ${stg_transactions} WHERE transaction_id <> ''
