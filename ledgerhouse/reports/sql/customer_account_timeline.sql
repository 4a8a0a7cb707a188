WITH days AS (
    SELECT l.cust_id, l.acct_id, product, day,
           day - row_number() OVER (PARTITION BY l.cust_id, l.acct_id, product ORDER BY day)::INTEGER AS run
    FROM ${snapshots_in_force}
    JOIN ${daily_links} l ON l.record_date = links_on
    JOIN ${daily_customers} c ON c.record_date = customers_on AND c.cust_id = l.cust_id
    JOIN ${daily_accounts} a ON a.record_date = accounts_on AND a.acct_id = l.acct_id
    WHERE is_actv = 'Y' AND retail_acct = 'Y' AND year(day) = 2024
)
SELECT cust_id, acct_id, product, min(day) AS from_date, max(day) AS to_date
FROM days GROUP BY cust_id, acct_id, product, run
