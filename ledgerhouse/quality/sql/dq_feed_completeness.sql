WITH seen AS (SELECT *, min(record_date) OVER (PARTITION BY table_name, entity) AS first_date FROM ${master_keys}),
snapshots AS (
    SELECT table_name, record_date, lag(record_date) OVER in_order AS previous_date, count(*) AS key_count,
           count(*) FILTER (first_date = record_date) AS new_keys, lag(count(*), 1, 0) OVER in_order AS previous_count,
           coalesce(len(list_intersect(list(entity), lag(list(entity)) OVER in_order)), 0) AS kept_keys
    FROM seen GROUP BY table_name, record_date WINDOW in_order AS (PARTITION BY table_name ORDER BY record_date)
)
SELECT table_name, record_date, previous_date, key_count, new_keys, key_count - new_keys - kept_keys AS returned_keys,
       previous_count - kept_keys AS missing_keys, missing_keys * 10 > previous_count AS suspect
FROM snapshots
