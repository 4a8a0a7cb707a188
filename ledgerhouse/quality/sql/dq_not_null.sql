SELECT table_name, column_name, day AS record_date, count(*) - count(cell) AS null_count, count(*) AS row_count
FROM ${bronze_cells} GROUP BY ALL HAVING null_count > 0
