SELECT 'customers' AS table_name, [cust_id] AS entity, record_date FROM ${daily_customers}
UNION ALL SELECT 'accounts', [acct_id], record_date FROM ${daily_accounts}
UNION ALL SELECT 'cust_acct', [cust_id, acct_id], record_date FROM ${daily_links}
