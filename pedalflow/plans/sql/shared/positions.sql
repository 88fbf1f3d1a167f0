-- Each station's latest valid coordinates.
SELECT station, latitude, longitude
FROM readings
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
QUALIFY row_number() OVER (PARTITION BY station ORDER BY taken_at DESC, snapshot_id DESC) = 1
