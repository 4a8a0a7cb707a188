SELECT transaction_date, transaction_type,
       count(*) FILTER (NOT late) AS on_time_count,
       coalesce(sum(amount) FILTER (NOT late), 0)::DECIMAL(28, 2) AS on_time_amount,
       count(*) FILTER (late) AS late_count,
       coalesce(sum(amount) FILTER (late), 0)::DECIMAL(28, 2) AS late_amount
FROM (SELECT *, landed_at::DATE - transaction_date > 7 AS late FROM ${parsed_messages})
WHERE transaction_date IS NOT NULL GROUP BY ALL
