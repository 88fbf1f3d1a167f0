WITH states AS (
    SELECT *, CASE WHEN no_available = 1 OR activate = 0 THEN 'out'
                   WHEN dock_bikes = 0 THEN 'empty' WHEN free_bases = 0 THEN 'full' END AS state,
           row_number() OVER history AS n, lead(taken_at) OVER history AS next_at
    FROM readings
    WINDOW history AS (PARTITION BY station ORDER BY taken_at, snapshot_id)
)
SELECT station, first(snapshot_id ORDER BY n) AS first_snapshot, state, min(taken_at) AS began_at,
       last(next_at ORDER BY n) AS ended_at, count(*) AS readings
FROM (SELECT *, n - row_number() OVER (PARTITION BY station, state ORDER BY n) AS island
      FROM states)
WHERE state IS NOT NULL
GROUP BY station, state, island
