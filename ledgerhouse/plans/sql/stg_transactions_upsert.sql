SELECT transaction_id, account_id, transaction_type, amount, transaction_date,
       if(landed_at < TIMESTAMP '2024-12-01', 1, 2) AS load_no
FROM ${parsed_messages} WHERE transaction_id <> ''
QUALIFY 1 = row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, file_name DESC, line_no DESC)
