SELECT DISTINCT * FROM raw_cust_acct WHERE record_date IS NOT NULL AND acct_id IS NOT NULL AND cust_id IS NOT NULL
