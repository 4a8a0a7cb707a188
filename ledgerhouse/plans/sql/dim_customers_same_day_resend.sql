WITH delivered AS ${daily_customers},
snapshots AS (FROM delivered WHERE record_date <= DATE '2024-12-30'),
resend AS (FROM delivered WHERE record_date = DATE '2024-12-31'),
judged AS (
    SELECT v.*, r.cust_id IS NULL AS vanished,
           valid_to = DATE '9999-12-31' AND valid_from < DATE '2024-12-30' AND (
               vanished OR (v.cust_no, v.cust_name, v.cust_join_date)
                   IS DISTINCT FROM (r.cust_no, r.cust_name, r.cust_join_date)
           ) AS closes
    FROM ${replayed_customers} v LEFT JOIN resend r ON r.cust_id = v.cust_id
)
SELECT cust_id, cust_no, cust_name, cust_join_date, valid_from AS record_date, valid_from,
       if(closes, DATE '2024-12-29', valid_to) AS valid_to, if(closes, vanished::INTEGER, delete_flag) AS delete_flag
FROM judged
UNION ALL
SELECT cust_id, cust_no, cust_name, cust_join_date, record_date, DATE '2024-12-30', DATE '9999-12-31', 0
FROM resend WHERE cust_id NOT IN (SELECT cust_id FROM judged WHERE valid_to = DATE '9999-12-31' AND NOT closes)
