WITH snapshots AS (FROM ${daily_customers} WHERE record_date <= DATE '2024-12-31')
SELECT cust_id, replayed.cust_no, replayed.cust_name, replayed.cust_join_date, record_date, row_hash,
       valid_from, replayed.valid_to, replayed.delete_flag
FROM ${replayed_customers} replayed JOIN ${dim_customers_initial_load} loaded USING (cust_id, valid_from)
WHERE loaded.valid_to >= valid_from
