WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY taken_at, snapshot_id) AS n,
           n - row_number() OVER (
               PARTITION BY station, name, total_bases ORDER BY taken_at, snapshot_id) AS island
    FROM readings
    WHERE name IS NOT NULL AND total_bases IS NOT NULL
)
SELECT station, (row_number() OVER history)::INT AS version, name, total_bases,
       min(taken_at) AS valid_from, lead(min(taken_at)) OVER history AS valid_to,
       count(*) AS readings
FROM islands
GROUP BY station, name, total_bases, island
WINDOW history AS (PARTITION BY station ORDER BY min(n))
