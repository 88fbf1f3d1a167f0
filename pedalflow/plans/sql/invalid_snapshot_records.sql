SELECT line_id, file_name,
       CASE WHEN doc IS NULL THEN 'malformed_json' WHEN elements IS NULL THEN 'no_stations'
            WHEN len(elements) = 0 THEN 'empty_stations' WHEN lacking > 0 THEN 'missing_key'
       END AS reason,
       nullif(lacking, 0) AS incomplete
FROM (
    SELECT *, len([e FOR e IN elements IF list_has_all(json_keys(e), [
        'activate', 'name', 'reservations_count', 'light', 'total_bases', 'free_bases', 'number',
        'longitude', 'no_available', 'address', 'latitude', 'id']) IS NOT TRUE]) AS lacking
    FROM snapshot_documents
)
WHERE reason IS NOT NULL
