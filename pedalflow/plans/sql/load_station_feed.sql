WITH firsts AS (
    SELECT line_id, file_name, elements[1] AS s FROM snapshot_documents WHERE elements IS NOT NULL
), fields AS (
    SELECT line_id, file_name, key, s ->> key AS text,
           CASE WHEN json_type(s -> key) IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(text AS BIGINT) END AS whole,
           TRY_CAST(whole AS INT) AS small,
           CASE WHEN json_type(s -> key) = 'DOUBLE'
                  OR regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                THEN TRY_CAST(text AS DOUBLE) END AS degrees
    FROM (SELECT *, unnest(list_append(json_keys(s), 'id')) AS key FROM firsts)
)
SELECT max(text) FILTER (key = 'name') AS name,
       max(small) FILTER (key = 'reservations_count') AS reservations_count,
       max(small) FILTER (key = 'light') AS light,
       max(small) FILTER (key = 'total_bases') AS total_bases,
       max(small) FILTER (key = 'free_bases') AS free_bases,
       max(text) FILTER (key = 'number') AS number,
       max(degrees) FILTER (key = 'longitude') AS longitude,
       max(small) FILTER (key = 'no_available') AS no_available,
       max(text) FILTER (key = 'address') AS address,
       max(degrees) FILTER (key = 'latitude') AS latitude,
       max(small) FILTER (key = 'dock_bikes') AS dock_bikes,
       max(whole) FILTER (key = 'id') AS id,
       nullif(regexp_extract(file_name, '([0-9]{6})\.json$', 1), '') AS period
FROM fields
GROUP BY line_id, file_name
