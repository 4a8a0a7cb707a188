WITH numbered AS (
    SELECT *, coalesce(lead(record_date) OVER in_order - 1, DATE '9999-12-31') AS last_day,
           row_number() OVER in_order
               - row_number()
                   OVER (PARTITION BY cust_id, cust_no, cust_name, cust_join_date ORDER BY record_date) AS run
    FROM ${daily_customers} WINDOW in_order AS (PARTITION BY cust_id ORDER BY record_date)
)
SELECT cust_id, cust_no, cust_name, cust_join_date, min(record_date) AS valid_from, max(last_day) AS valid_to,
       count(*) AS merged_versions
FROM numbered GROUP BY cust_id, cust_no, cust_name, cust_join_date, run
