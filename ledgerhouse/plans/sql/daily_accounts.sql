-- The greatest row of each key and date.
SELECT * FROM raw_accounts
WHERE acct_id IS NOT NULL AND record_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY acct_id, record_date
    ORDER BY acct_open_date DESC NULLS LAST, acct_no DESC NULLS LAST, product DESC NULLS LAST,
    sub_product DESC NULLS LAST, is_actv DESC NULLS LAST, retail_acct DESC NULLS LAST,
    holding_type DESC NULLS LAST
)
