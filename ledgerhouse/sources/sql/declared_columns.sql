SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS column_no,
       unnest(list_transform(names, lambda name:
           CASE WHEN name LIKE '%date' THEN 'date' WHEN name = 'amount' THEN 'double' ELSE 'string' END
       )) AS data_type
FROM (VALUES
    ('transactions', ['record_date', 'tran_id', 'acct_id', 'tran_type', 'amount', 'tran_date']),
    ('customers', ['cust_id', 'cust_no', 'cust_name', 'record_date', 'cust_join_date']),
    ('accounts', ['acct_id', 'record_date', 'acct_open_date', 'acct_no', 'product', 'sub_product', 'is_actv',
                  'retail_acct', 'holding_type']),
    ('cust_acct', ['record_date', 'acct_id', 'cust_id'])
) AS declared(table_name, names)
