WITH states AS (
    SELECT day, acct_id, product, if(is_actv = 'Y', 'active', 'inactive') AS state
    FROM ${snapshots_in_force} JOIN ${daily_accounts} ON record_date = accounts_on WHERE day = last_day(day)
), months AS ${reporting_months},
opening AS (FROM states JOIN months ON day = snp_dt_mth_prtn - 1),
closing AS (FROM states JOIN months ON day = month_end)
SELECT snp_dt_mth_prtn, if(closing.state IS NULL, opening.product, closing.product) AS product,
       coalesce(opening.state, 'absent') AS from_state, coalesce(closing.state, 'absent') AS to_state,
       count(*) AS account_count
FROM opening FULL JOIN closing USING (snp_dt_mth_prtn, acct_id) GROUP BY ALL
