-- For each day of the year and the day before it, the date of each master feed's snapshot.
SELECT day,
       (SELECT max(record_date) FROM (SELECT DISTINCT record_date FROM raw_customers)
           WHERE record_date <= day) AS customers_on,
       (SELECT max(record_date) FROM (SELECT DISTINCT record_date FROM raw_accounts)
           WHERE record_date <= day) AS accounts_on,
       (SELECT max(record_date) FROM (SELECT DISTINCT record_date FROM raw_cust_acct)
           WHERE record_date <= day) AS links_on
FROM (SELECT DATE '2023-12-31' + number::INTEGER AS day FROM range(367) AS days(number))
