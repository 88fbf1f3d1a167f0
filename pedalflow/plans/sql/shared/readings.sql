-- What each poll says about each station, without repeats.
SELECT id AS station, *
FROM records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_id, id ORDER BY place DESC) = 1
