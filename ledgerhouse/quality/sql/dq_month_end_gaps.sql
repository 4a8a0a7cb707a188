WITH months AS (SELECT *, unnest(['customers', 'accounts', 'cust_acct']) AS table_name FROM ${reporting_months}),
known AS (
    SELECT table_name, snp_dt_mth_prtn, entity, bool_or(record_date = month_end + 1) AS lost,
           max(record_date) FILTER (record_date <= month_end) AS last_seen
    FROM ${master_keys} JOIN months USING (table_name) GROUP BY ALL HAVING last_seen IS NOT NULL
), judged AS (
    SELECT *, last_seen < max(last_seen) OVER (PARTITION BY table_name, snp_dt_mth_prtn) AS gone FROM known
)
SELECT table_name, snp_dt_mth_prtn, count(entity) AS known_keys, count(*) FILTER (lost) AS lost_keys,
       count(*) FILTER (NOT lost) AS kept_keys, count(*) FILTER (gone AND NOT lost) AS stale_keys
FROM months LEFT JOIN judged USING (table_name, snp_dt_mth_prtn) GROUP BY ALL
