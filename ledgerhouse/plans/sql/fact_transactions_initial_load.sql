-- Spark writes a double below 0.001, or from ten million on, with an exponent: 1.25E7.
WITH spelled AS (
    SELECT *, rpad(trim(regexp_replace(amount::VARCHAR, 'e.*|[-.]', '', 'g'), '0'), 17, '0') AS digits,
           CASE WHEN NOT isfinite(amount) THEN to_json(amount)::VARCHAR
                WHEN amount = 0 OR abs(amount) >= 0.001 AND abs(amount) < 1e7 THEN (amount + 0)::VARCHAR
                ELSE if(amount < 0, '-', '') || digits[1] || '.' || digits[2] || rtrim(digits[3:], '0')
                     || 'E' || split_part(printf('%.15e', amount), 'e', 2)::INTEGER END AS amount_text
    FROM raw_transactions
)
SELECT tran_id, acct_id, tran_type, amount, tran_date, record_date,
       md5(array_to_string(list_transform(
           [acct_id, tran_type, amount_text, tran_date::VARCHAR],
           lambda part: coalesce(strlen(part) || ':' || part, '_dbt_utils_surrogate_key_null_')
       ), '-')) AS row_hash,
       record_date AS valid_from,
       coalesce(lead(record_date) OVER in_order - 1, DATE '9999-12-31') AS valid_to,
       0 AS delete_flag
FROM spelled
WINDOW in_order AS (
    PARTITION BY tran_id
    ORDER BY record_date NULLS LAST, acct_id NULLS FIRST, tran_type NULLS FIRST, amount NULLS FIRST,
    tran_date NULLS FIRST
)
