-- The greatest row of each key and date.
SELECT * FROM raw_transactions
WHERE tran_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY tran_id, record_date
    ORDER BY acct_id DESC NULLS LAST, tran_type DESC NULLS LAST, amount DESC NULLS LAST,
    tran_date DESC NULLS LAST
)
