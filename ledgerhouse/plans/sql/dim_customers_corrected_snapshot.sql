WITH last_resends AS (
    SELECT * EXCLUDE (resend_no) FROM customer_corrections WHERE cust_id IS NOT NULL
    QUALIFY resend_no = max(resend_no) OVER (PARTITION BY record_date)
), raw_customers AS (
    FROM raw_customers ANTI JOIN last_resends USING (record_date) UNION ALL BY NAME FROM last_resends
), snapshots AS (FROM ${daily_customers} WHERE record_date <= DATE '2024-12-31')
FROM ${replayed_customers}
