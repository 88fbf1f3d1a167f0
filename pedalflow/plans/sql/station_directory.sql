SELECT station,
       last(name ORDER BY taken_at, snapshot_id) FILTER (name IS NOT NULL) AS name,
       last(number ORDER BY taken_at, snapshot_id) FILTER (number IS NOT NULL) AS number,
       last(address ORDER BY taken_at, snapshot_id) FILTER (address IS NOT NULL) AS address,
       last(total_bases ORDER BY taken_at, snapshot_id) FILTER (total_bases IS NOT NULL)
           AS total_bases,
       positions.latitude, positions.longitude,
       min(taken_at) AS first_seen, max(taken_at) AS last_seen, count(*) AS readings
FROM readings
LEFT JOIN positions USING (station)
GROUP BY ALL
