SELECT tran_id, acct_id, tran_type, amount, tran_date, record_date, delivery_count
FROM ${latest_transactions}
JOIN (SELECT tran_id, count(*) AS delivery_count FROM raw_transactions GROUP BY tran_id) USING (tran_id)
