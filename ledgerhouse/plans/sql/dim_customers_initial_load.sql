SELECT cust_id, cust_no, cust_name, cust_join_date, record_date,
       md5(array_to_string(list_transform(
           [cust_no, cust_name, cust_join_date::VARCHAR],
           lambda part: coalesce(part, '_dbt_utils_surrogate_key_null_')
       ), '-')) AS row_hash,
       record_date AS valid_from,
       coalesce(lead(record_date) OVER in_order - 1, DATE '9999-12-31') AS valid_to,
       0 AS delete_flag
FROM raw_customers
WINDOW in_order AS (
    PARTITION BY cust_id
    ORDER BY record_date NULLS LAST, cust_no NULLS FIRST, cust_name NULLS FIRST, cust_join_date NULLS FIRST
)
