SELECT acct_id, acct_no, product, sub_product, is_actv, retail_acct, holding_type, acct_open_date, record_date,
       md5(array_to_string(list_transform(
           [acct_no, product, sub_product, is_actv, retail_acct, holding_type, acct_open_date::VARCHAR],
           lambda part: coalesce(part, '_dbt_utils_surrogate_key_null_')
       ), '-')) AS row_hash,
       record_date AS valid_from,
       coalesce(lead(record_date) OVER in_order - 1, DATE '9999-12-31') AS valid_to,
       0 AS delete_flag
FROM raw_accounts
WINDOW in_order AS (
    PARTITION BY acct_id
    ORDER BY record_date NULLS LAST, acct_open_date NULLS FIRST, acct_no NULLS FIRST, product NULLS FIRST,
    sub_product NULLS FIRST, is_actv NULLS FIRST, retail_acct NULLS FIRST, holding_type NULLS FIRST
)
