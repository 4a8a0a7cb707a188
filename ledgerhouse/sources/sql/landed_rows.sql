WITH lines AS (FROM landing_json),
objects AS MATERIALIZED (SELECT *, dates['record_date'] AS record_date FROM ${json_values} WHERE is_object)
SELECT file_name, line_no, feed, record_date, texts['cust_id'] AS cust_id, texts['cust_no'] AS cust_no,
       texts['cust_name'] AS cust_name, dates['cust_join_date'] AS cust_join_date
FROM objects WHERE feed = 'customers'
UNION ALL BY NAME
SELECT file_name, line_no, feed, record_date, texts['acct_id'] AS acct_id, dates['acct_open_date'] AS acct_open_date,
       texts['acct_no'] AS acct_no, texts['product'] AS product, texts['sub_product'] AS sub_product,
       texts['is_actv'] AS is_actv, texts['retail_acct'] AS retail_acct, texts['holding_type'] AS holding_type
FROM objects WHERE feed = 'accounts'
UNION ALL BY NAME
SELECT file_name, line_no, feed, record_date, texts['acct_id'] AS acct_id, texts['cust_id'] AS cust_id
FROM objects WHERE feed = 'cust_acct'
UNION ALL BY NAME
SELECT file_name, line_no, feed, record_date, texts['tran_id'] AS tran_id, texts['acct_id'] AS acct_id,
       texts['tran_type'] AS tran_type, numbers['amount']::DOUBLE AS amount, dates['tran_date'] AS tran_date
FROM objects WHERE feed = 'transactions'
