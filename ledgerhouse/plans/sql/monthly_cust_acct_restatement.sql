WITH loads AS (
    SELECT DISTINCT date_trunc('month', record_date)::DATE AS snp_dt_mth_prtn, cust_id, acct_id,
           list_position([DATE '2024-11-29', DATE '2024-12-13', DATE '2024-12-31'], record_date) AS load_no
    FROM raw_cust_acct WHERE load_no IS NOT NULL
)
SELECT * FROM loads early
WHERE load_no <> 2
   OR NOT EXISTS (FROM loads late WHERE late.load_no = 3 AND late.cust_id = early.cust_id
       AND late.acct_id = early.acct_id)
