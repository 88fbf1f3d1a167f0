-- Every object in the list of a station line that has a real poll time.
WITH objects AS (
    SELECT line_id, file_name, TRY_CAST(doc ->> '_id' AS TIMESTAMP) AS taken_at,
           unnest(elements) AS s, generate_subscripts(elements, 1) AS place
    FROM snapshot_documents
    WHERE regexp_full_match(doc ->> '_id',
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
), fields AS (
    SELECT line_id, file_name, taken_at, place, key, s ->> key AS text,
           CASE WHEN json_type(s -> key) IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(text AS BIGINT) END AS whole,
           TRY_CAST(whole AS INT) AS small,
           CASE WHEN json_type(s -> key) = 'DOUBLE'
                  OR regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                THEN TRY_CAST(text AS DOUBLE) END AS degrees
    FROM (SELECT *, unnest(list_append(json_keys(s), 'id')) AS key
          FROM objects
          WHERE json_type(s) = 'OBJECT' AND year(taken_at) >= 1)
)
SELECT nullif(regexp_extract(file_name, '([0-9]{6})\.json$', 1), '') AS period, taken_at,
       max(whole) FILTER (key = 'id') AS id,
       max(text) FILTER (key = 'name') AS name,
       max(text) FILTER (key = 'number') AS number,
       max(text) FILTER (key = 'address') AS address,
       max(degrees) FILTER (key = 'longitude') AS longitude,
       max(degrees) FILTER (key = 'latitude') AS latitude,
       max(small) FILTER (key = 'activate') AS activate,
       max(small) FILTER (key = 'no_available') AS no_available,
       max(small) FILTER (key = 'light') AS light,
       max(small) FILTER (key = 'total_bases') AS total_bases,
       max(small) FILTER (key = 'free_bases') AS free_bases,
       max(small) FILTER (key = 'dock_bikes') AS dock_bikes,
       max(small) FILTER (key = 'reservations_count') AS reservations_count
FROM fields
GROUP BY line_id, file_name, taken_at, place
