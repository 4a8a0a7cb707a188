WITH declared AS (SELECT table_name AS feed, column_name AS key_name, data_type FROM ${declared_columns}),
lines AS (FROM landing_json SEMI JOIN declared USING (feed)),
objects AS MATERIALIZED (FROM ${json_values} WHERE is_object),
problems AS (
    SELECT feed, key_name, file_name,
           CASE WHEN NOT map_contains(kinds, key_name) THEN 'missing'
                WHEN kinds[key_name] = 'NULL' THEN NULL
                WHEN data_type = 'string' AND kinds[key_name] <> 'VARCHAR'
                  OR data_type = 'double' AND kinds[key_name] NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  OR data_type = 'date' AND dates[key_name] IS NULL THEN 'wrong_type' END AS problem
    FROM objects JOIN declared USING (feed)
    UNION ALL
    SELECT *, 'undeclared' FROM (SELECT feed, unnest(map_keys(kinds)) AS key_name, file_name FROM objects)
    ANTI JOIN declared USING (feed, key_name)
)
SELECT feed, key_name, problem, count(*) AS line_count, min(file_name) AS first_file
FROM problems WHERE problem IS NOT NULL GROUP BY ALL
