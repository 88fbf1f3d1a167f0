SELECT role, rank, station, name, rides
FROM rankings
LEFT JOIN (SELECT id, last(name ORDER BY taken_at, snapshot_id, place) AS name
           FROM records
           WHERE name IS NOT NULL
           GROUP BY id) ON id = station
WHERE rank <= 10
