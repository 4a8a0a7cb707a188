WITH RECURSIVE links AS MATERIALIZED (FROM ${daily_links} WHERE record_date = DATE '2024-12-31'),
reached(cust_id, hops, nearest_holder) USING KEY (cust_id) AS (
    SELECT DISTINCT cust_id, 0, cust_id FROM links NATURAL JOIN ${daily_accounts} WHERE holding_type = 'Corporate'
    UNION ALL
    SELECT partner.cust_id, min(hops) + 1, min(nearest_holder)
    FROM reached JOIN links own USING (cust_id) JOIN links partner USING (acct_id)
    WHERE partner.cust_id NOT IN (SELECT cust_id FROM recurring.reached) GROUP BY partner.cust_id
)
SELECT * FROM (SELECT DISTINCT cust_id FROM links) LEFT JOIN reached USING (cust_id)
