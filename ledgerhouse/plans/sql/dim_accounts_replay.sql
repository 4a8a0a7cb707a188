WITH raw_accounts AS (SELECT * FROM ${daily_accounts} WHERE record_date <= DATE '2024-12-31'),
calendar AS (
    SELECT record_date, row_number() OVER in_order AS number, lead(record_date) OVER in_order AS next_date
    FROM (SELECT DISTINCT record_date FROM raw_accounts) WINDOW in_order AS (ORDER BY record_date)
), numbered AS (
    SELECT *, number - row_number() OVER (PARTITION BY acct_id, row_hash ORDER BY number) AS run
    FROM ${dim_accounts_initial_load} JOIN calendar USING (record_date)
), runs AS (
    SELECT acct_id, min(record_date) AS record_date, last(next_date ORDER BY number) AS ended_by
    FROM numbered GROUP BY acct_id, row_hash, run
)
SELECT numbered.* EXCLUDE (number, next_date, run) REPLACE (
    coalesce(ended_by - 1, DATE '9999-12-31') AS valid_to,
    (ended_by IS NOT NULL AND NOT EXISTS (
        FROM raw_accounts later WHERE later.acct_id = runs.acct_id AND later.record_date = ended_by
    ))::INTEGER AS delete_flag
)
FROM numbered JOIN runs USING (acct_id, record_date)
