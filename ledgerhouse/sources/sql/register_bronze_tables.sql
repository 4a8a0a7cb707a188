SELECT table_name, column_name, column_no, data_type, count(present) AS row_count, count(cell) AS non_null_count
FROM ${declared_columns} LEFT JOIN (SELECT *, true AS present FROM ${bronze_cells}) USING (table_name, column_name)
GROUP BY ALL
