WITH RECURSIVE links AS MATERIALIZED (FROM ${daily_links} WHERE record_date = DATE '2024-12-31'),
reach(cust_id, origin) AS (
    SELECT cust_id, cust_id FROM links
    UNION
    SELECT partner.cust_id, origin FROM reach JOIN links own USING (cust_id) JOIN links partner USING (acct_id)
    WHERE origin < partner.cust_id
), members AS (
    SELECT cust_id, min(origin) AS household_id FROM reach GROUP BY cust_id
)
SELECT * FROM members JOIN (
    SELECT household_id, count(DISTINCT cust_id) AS household_customers, count(DISTINCT acct_id) AS household_accounts
    FROM members JOIN links USING (cust_id) GROUP BY household_id
) USING (household_id)
