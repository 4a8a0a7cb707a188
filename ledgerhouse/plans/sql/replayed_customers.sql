-- The history of the customer snapshots in `snapshots`, which the including statement defines.
WITH calendar AS (
    SELECT record_date, row_number() OVER in_order AS number, lead(record_date) OVER in_order AS next_date
    FROM (SELECT DISTINCT record_date FROM snapshots) WINDOW in_order AS (ORDER BY record_date)
), numbered AS (
    SELECT *, number - row_number()
        OVER (PARTITION BY cust_id, cust_no, cust_name, cust_join_date ORDER BY number) AS run
    FROM snapshots JOIN calendar USING (record_date)
), runs AS (
    SELECT cust_id, cust_no, cust_name, cust_join_date, min(record_date) AS valid_from,
           last(next_date ORDER BY number) AS ended_by
    FROM numbered GROUP BY cust_id, cust_no, cust_name, cust_join_date, run
)
SELECT * EXCLUDE (ended_by), coalesce(ended_by - 1, DATE '9999-12-31') AS valid_to,
       (ended_by IS NOT NULL AND NOT EXISTS (
           FROM snapshots later WHERE later.cust_id = runs.cust_id AND later.record_date = ended_by
       ))::INTEGER AS delete_flag
FROM runs
