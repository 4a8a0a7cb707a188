SELECT transaction_id, account_id, transaction_type, amount, transaction_date
FROM ${parsed_messages} WHERE length(json_payload) > 2
