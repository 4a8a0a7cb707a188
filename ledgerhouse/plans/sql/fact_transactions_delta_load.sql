WITH starts AS (
    SELECT * FROM ${daily_transactions} WHERE record_date IS NOT NULL
    QUALIFY (tran_id, acct_id, tran_type, amount, tran_date) IS DISTINCT FROM
            lag((tran_id, acct_id, tran_type, amount, tran_date)) OVER (PARTITION BY tran_id ORDER BY record_date)
)
SELECT tran_id, acct_id, tran_type, amount, tran_date, record_date AS valid_from,
       coalesce(lead(record_date) OVER (PARTITION BY tran_id ORDER BY record_date) - 1, DATE '9999-12-31') AS valid_to,
       0 AS delete_flag
FROM starts
