WITH loaded AS ${bridge_cust_acct_initial_load},
batch AS (
    SELECT * REPLACE (DATE '9999-12-31' AS valid_to) FROM loaded WHERE record_date = DATE '2024-12-31'
), judged AS (
    SELECT *, valid_to >= DATE '2024-12-30' AS was_open,
           cust_id IS NOT NULL AND acct_id IS NOT NULL
               AND NOT EXISTS (FROM batch b WHERE b.cust_id = v.cust_id AND b.acct_id = v.acct_id) AS vanished,
           EXISTS (FROM batch b WHERE b.cust_id = v.cust_id AND b.acct_id = v.acct_id
               AND b.row_hash <> v.row_hash) AS changed
    FROM loaded v WHERE record_date < DATE '2024-12-31'
), kept AS (
    SELECT * EXCLUDE (was_open, vanished, changed) REPLACE (
        CASE WHEN NOT was_open THEN valid_to WHEN vanished OR changed THEN DATE '2024-12-30'
             ELSE DATE '9999-12-31' END AS valid_to,
        (was_open AND vanished)::INTEGER AS delete_flag
    ) FROM judged
)
SELECT * FROM kept
UNION ALL
SELECT * FROM batch b
WHERE NOT EXISTS (FROM kept v WHERE b.cust_id = v.cust_id AND b.acct_id = v.acct_id AND v.valid_to = DATE '9999-12-31')
