WITH cells AS (
    FROM (SELECT * REPLACE (acct_open_date::VARCHAR AS acct_open_date) FROM ${daily_accounts})
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (acct_id, record_date))))
)
SELECT acct_id, record_date AS changed_on, column_name, lag(record_date) OVER in_order AS previous_date,
       lag(new_value) OVER in_order AS old_value, new_value
FROM cells WINDOW in_order AS (PARTITION BY acct_id, column_name ORDER BY record_date)
QUALIFY previous_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
