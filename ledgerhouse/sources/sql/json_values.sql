-- The same, with maps of the values that are well-formed dates and numbers.
SELECT *,
       map(map_keys(texts), list_transform(map_values(texts), lambda written:
           CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') AND written >= '0001'
               THEN try_cast(written AS DATE) END
       )) AS dates,
       map(map_keys(texts), list_transform(map_values(texts), lambda written:
           CASE WHEN regexp_full_match(written, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *') THEN written END
       )) AS numbers
FROM ${json_objects}
