WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS total
    FROM (SELECT 'trips' AS feed, doc FROM checked_lines
          UNION ALL SELECT 'snapshots', doc FROM snapshot_documents
          UNION ALL SELECT 'stations', unnest(elements) FROM snapshot_documents)
    WHERE json_type(doc) = 'OBJECT'
)
SELECT feed, key, count(*) AS records, count(*) / total AS share
FROM (SELECT feed, total, unnest(list_distinct(json_keys(doc))) AS key FROM objects)
GROUP BY feed, key, total
