WITH versions AS MATERIALIZED (SELECT *, row_number() OVER () AS number FROM ${dim_accounts_daily_load}),
judged AS (
    SELECT *, EXISTS (
        FROM versions other
        WHERE other.acct_id IS NOT DISTINCT FROM v.acct_id AND other.number <> v.number
          AND greatest(other.valid_from, v.valid_from) <= least(other.valid_to, v.valid_to)
    ) AS shares_a_day
    FROM versions v
)
SELECT acct_id, count(*) AS version_count, count(*) FILTER (valid_to = DATE '9999-12-31') AS open_versions,
       count(*) FILTER (valid_to < valid_from) AS reversed_versions,
           count(*) FILTER (shares_a_day) AS overlapping_versions
FROM judged GROUP BY acct_id HAVING open_versions > 1 OR reversed_versions > 0 OR overlapping_versions > 0
