-- One row per ride id, from the latest file that delivered it.
SELECT *, count(*) OVER (PARTITION BY ride_id) AS copies
FROM trips
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY source_file DESC) = 1
