WITH lines AS (FROM raw_transactions_json),
trimmed AS (
    SELECT *, list_transform(
        [texts['tran_id'], texts['acct_id'], texts['tran_type']],
        lambda written: regexp_replace(written, replace('^_+|_+$', '_',
            '[\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]'
        ), '', 'g')
    ) AS names
    FROM ${json_values}
)
SELECT file_name, line_no, landed_at, json_payload, is_object,
       names[1] AS transaction_id, names[2] AS account_id, names[3] AS transaction_type,
       try_cast(numbers['amount'] AS DECIMAL(18, 2)) AS amount, dates['tran_date'] AS transaction_date
FROM trimmed
