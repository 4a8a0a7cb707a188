WITH last_use AS (
    SELECT acct_id, max(tran_date) AS last_tran_date FROM ${debits_and_credits}
    WHERE tran_date <= DATE '2024-12-31' GROUP BY acct_id
)
SELECT acct_id, product, last_tran_date, (record_date - coalesce(last_tran_date, acct_open_date))::INTEGER AS idle_days
FROM ${daily_accounts} LEFT JOIN last_use USING (acct_id)
WHERE record_date = DATE '2024-12-31' AND is_actv = 'Y' AND (idle_days >= 90 OR idle_days IS NULL)
