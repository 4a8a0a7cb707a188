WITH snapshots AS (FROM ${daily_customers} QUALIFY record_date < max(record_date) OVER ())
SELECT * FROM ${replayed_customers}
