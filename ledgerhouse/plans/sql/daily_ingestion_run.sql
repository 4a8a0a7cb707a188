-- After each date a key's open versions are either those it had, if they and its batch rows are all equal,
-- or else its batch rows.
WITH RECURSIVE days(step, business_date) AS (
    VALUES (1, DATE '2024-12-27'), (2, DATE '2024-12-30'), (3, DATE '2024-12-31')
), delivered(table_name, entity, row_hash, business_date) AS (
    SELECT 'dim_customers', cust_id, row_hash, record_date FROM ${dim_customers_initial_load}
    UNION ALL SELECT 'dim_accounts', acct_id, row_hash, record_date FROM ${dim_accounts_initial_load}
    UNION ALL SELECT 'bridge_cust_acct', md5(cust_id) || acct_id, row_hash, record_date
        FROM ${bridge_cust_acct_initial_load}
    UNION ALL SELECT 'fact_transactions', tran_id, row_hash, record_date FROM ${fact_transactions_initial_load}
), batches AS MATERIALIZED (
    SELECT table_name, entity, step, list(row_hash) AS hashes
        FROM delivered JOIN days USING (business_date) GROUP BY ALL
), states(table_name, entity, step, batch, closed, open_hashes) AS (
    SELECT DISTINCT table_name, entity, 0, 0::BIGINT, 0::BIGINT, []::VARCHAR[] FROM batches
    UNION ALL
    SELECT table_name, entity, step, len(offered),
        CASE WHEN entity IS NULL OR unchanged THEN 0 ELSE len(open_hashes) END,
           CASE WHEN entity IS NULL THEN open_hashes || offered WHEN unchanged THEN open_hashes ELSE offered END
    FROM (
        SELECT s.table_name, s.entity, s.step + 1 AS step, open_hashes, coalesce(hashes, []) AS offered,
               len(offered) * len(open_hashes) > 0 AND list_unique(offered || open_hashes) = 1 AS unchanged
        FROM states s LEFT JOIN batches b
          ON b.table_name = s.table_name AND b.entity IS NOT DISTINCT FROM s.entity AND b.step = s.step + 1
        WHERE s.step < 3
    )
), totals AS (
    SELECT table_name, business_date, coalesce(sum(batch), 0)::BIGINT AS batch_rows,
           coalesce(sum(closed) FILTER (batch > 0), 0)::BIGINT AS closed_changed,
           coalesce(sum(closed) FILTER (batch = 0), 0)::BIGINT AS closed_deleted,
           coalesce(sum(len(open_hashes)), 0)::BIGINT AS open_rows
    FROM (
        SELECT *, unnest(['dim_customers', 'dim_accounts', 'bridge_cust_acct', 'fact_transactions']) AS table_name
            FROM days
    ) LEFT JOIN states USING (table_name, step)
    GROUP BY ALL
)
SELECT table_name, business_date, batch_rows,
       open_rows + closed_changed + closed_deleted
           - lag(open_rows, 1, 0) OVER (PARTITION BY table_name ORDER BY business_date) AS added,
       closed_changed, closed_deleted, open_rows
FROM totals
