WITH tested(column_name, found_value, record_date, accepted) AS (
    SELECT 'tran_type', tran_type, record_date, ['Debit', 'Credit'] FROM raw_transactions
    UNION ALL SELECT 'is_actv', is_actv, record_date, ['Y', 'N'] FROM raw_accounts
    UNION ALL SELECT 'retail_acct', retail_acct, record_date, ['Y', 'N'] FROM raw_accounts
)
SELECT column_name, found_value, count(*) AS row_count, min(record_date) AS first_seen, max(record_date) AS last_seen,
       list_filter(accepted, lambda code: lower(code) = lower(regexp_extract(found_value, '^ *([A-Za-z]*) *$', 1)))[1]
           AS likely_value
FROM tested WHERE found_value IS NULL OR NOT list_contains(accepted, found_value)
GROUP BY column_name, found_value, accepted
