WITH RECURSIVE people AS MATERIALIZED (
    SELECT *, trim(regexp_replace(lower(cust_name), ' +', ' ', 'g'), ' ') AS plain_name FROM ${daily_customers}
    QUALIFY record_date = max(record_date) OVER (PARTITION BY cust_id)
), pairs(cust_id, partner) AS MATERIALIZED (
    SELECT a.cust_id, b.cust_id FROM people a JOIN people b USING (cust_no) WHERE cust_no <> ''
    UNION
    SELECT a.cust_id, b.cust_id FROM people a JOIN people b USING (plain_name, cust_join_date) WHERE plain_name <> ''
), reach(cust_id, origin) AS (
    SELECT cust_id, cust_id FROM people
    UNION
    SELECT partner, origin FROM reach JOIN pairs USING (cust_id) WHERE origin < partner
)
SELECT cust_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY cust_id
