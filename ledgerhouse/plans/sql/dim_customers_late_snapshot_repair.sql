WITH delivered AS (SELECT * FROM ${daily_customers} WHERE record_date <= DATE '2024-12-31'),
incomplete AS (WITH snapshots AS (FROM delivered WHERE record_date <> DATE '2024-06-14') FROM ${replayed_customers}),
repaired AS (WITH snapshots AS (FROM delivered) FROM ${replayed_customers})
SELECT 'removed' AS change_type, * FROM (FROM incomplete EXCEPT FROM repaired)
UNION ALL
SELECT 'added', * FROM (FROM repaired EXCEPT FROM incomplete)
