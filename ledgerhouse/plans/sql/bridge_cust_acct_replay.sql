WITH links AS (SELECT * FROM ${daily_links} WHERE record_date <= DATE '2024-12-31'),
calendar AS (
    SELECT record_date, row_number() OVER in_order AS number,
           coalesce(lead(record_date) OVER in_order - 1, DATE '9999-12-31') AS last_day
    FROM (SELECT DISTINCT record_date FROM links) WINDOW in_order AS (ORDER BY record_date)
), numbered AS (
    SELECT *, number - row_number() OVER (PARTITION BY cust_id, acct_id ORDER BY number) AS run
    FROM links JOIN calendar USING (record_date)
)
SELECT cust_id, acct_id, min(record_date) AS record_date, md5(cust_id || '-' || acct_id) AS row_hash,
       min(record_date) AS valid_from, max(last_day) AS valid_to, (valid_to < DATE '9999-12-31')::INTEGER AS delete_flag
FROM numbered GROUP BY cust_id, acct_id, run
