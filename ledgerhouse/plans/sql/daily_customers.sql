-- The greatest row of each key and date.
SELECT * FROM raw_customers
WHERE cust_id IS NOT NULL AND record_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY cust_id, record_date
    ORDER BY cust_no DESC NULLS LAST, cust_name DESC NULLS LAST, cust_join_date DESC NULLS LAST
)
