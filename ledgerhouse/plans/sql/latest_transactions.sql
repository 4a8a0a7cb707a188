SELECT * FROM ${daily_transactions}
QUALIFY 1 = row_number() OVER (PARTITION BY tran_id ORDER BY record_date DESC NULLS LAST)
