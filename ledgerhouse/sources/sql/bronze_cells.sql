-- One row per row and column of the bronze tables, with the value as text.
SELECT 'transactions' AS table_name, * FROM (SELECT record_date AS day, COLUMNS(*)::VARCHAR FROM raw_transactions)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (day))))
UNION ALL
SELECT 'customers', * FROM (SELECT record_date AS day, COLUMNS(*)::VARCHAR FROM raw_customers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (day))))
UNION ALL
SELECT 'accounts', * FROM (SELECT record_date AS day, COLUMNS(*)::VARCHAR FROM raw_accounts)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (day))))
UNION ALL
SELECT 'cust_acct', * FROM (SELECT record_date AS day, COLUMNS(*)::VARCHAR FROM raw_cust_acct)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (day))))
