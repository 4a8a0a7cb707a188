SELECT acct_id, holding_type, count(cust_id) AS holders,
       CASE WHEN holders = 0 THEN 'no_holder'
            WHEN holders > 1 AND holding_type = 'Single' THEN 'single_but_shared'
            WHEN holders = 1 AND holding_type = 'Joint' THEN 'joint_but_alone' END AS problem
FROM ${daily_accounts} LEFT JOIN ${daily_links} USING (acct_id, record_date)
WHERE record_date = DATE '2024-12-31' AND is_actv = 'Y'
GROUP BY acct_id, holding_type HAVING problem IS NOT NULL
