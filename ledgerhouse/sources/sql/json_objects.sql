-- The rows of `lines`, which the including statement defines, with maps of each valid object's top-level
-- keys to their JSON types and to their scalar values as written. Numbers are quoted to keep their digits.
WITH tokenized AS (
    SELECT *, regexp_replace(json_payload, '"(?:[^"\\]|\\.)*"|true|false|null', '0', 'g') AS skeleton,
           CASE WHEN json_valid(json_payload) AND regexp_full_match(skeleton, '\s*\{[-+.,:0-9eE\[\]{}\s]*')
                     AND NOT regexp_matches(skeleton, ',\s*[\]}]') THEN json_payload END AS object,
           array_to_string(list_transform(
               regexp_extract_all(object, '"(?:[^"\\]|\\.)*"|-?[0-9][-+.0-9eE]*|[^"0-9-]+'),
               lambda token: if(regexp_matches(token, '^[-0-9]'), '"' || token || '"', token)
           ), '') AS quoted
    FROM lines
), keyed AS (
    SELECT *, list_distinct(json_keys(object)) AS key_names,
           list_transform(key_names, lambda name: '/' || replace(replace(name, '~', '~0'), '/', '~1')) AS pointers
    FROM tokenized
)
SELECT * EXCLUDE (skeleton, object, quoted, key_names, pointers), object IS NOT NULL AS is_object,
       map(key_names, list_transform(pointers, lambda pointer: json_type(object, pointer))) AS kinds,
       map(key_names, list_transform(pointers, lambda pointer:
           CASE WHEN json_type(object, pointer) NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(quoted, pointer) END
       )) AS texts
FROM keyed
