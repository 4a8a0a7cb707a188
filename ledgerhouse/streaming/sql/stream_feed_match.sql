SELECT file_name, line_no, transaction_id, count(record_date) AS confirmations, min(record_date) AS confirmed_on
FROM ${parsed_messages}
LEFT JOIN raw_transactions ON tran_id = transaction_id
    AND record_date BETWEEN landed_at::DATE - 3 AND landed_at::DATE + 3
WHERE transaction_id <> '' GROUP BY ALL
