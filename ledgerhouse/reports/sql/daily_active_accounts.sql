SELECT day AS as_of_date, product, count(*) AS account_count, count(*) FILTER (is_actv = 'Y') AS active_accounts,
       count(*) FILTER (is_actv = 'Y' AND retail_acct = 'Y') AS active_retail_accounts
FROM ${snapshots_in_force} JOIN ${daily_accounts} ON record_date = accounts_on
WHERE year(day) = 2024 GROUP BY ALL
