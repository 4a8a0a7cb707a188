SELECT file_name, line_no,
       CASE WHEN coalesce(length(json_payload), 0) <= 2 THEN 'empty'
            WHEN NOT is_object THEN 'malformed'
            WHEN coalesce(transaction_id, '') = '' THEN 'no_transaction_id'
            WHEN coalesce(account_id, '') = '' THEN 'no_account_id'
            WHEN coalesce(transaction_type, '') = '' THEN 'no_transaction_type'
            WHEN amount IS NULL THEN 'bad_amount'
            WHEN transaction_date IS NULL THEN 'bad_date' END AS reason,
       json_payload
FROM ${parsed_messages} WHERE reason IS NOT NULL
