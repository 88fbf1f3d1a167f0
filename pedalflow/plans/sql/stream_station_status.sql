SELECT station, snapshot_id, taken_at, name, dock_bikes, free_bases, total_bases, no_available
FROM readings
QUALIFY row_number() OVER (PARTITION BY station ORDER BY taken_at DESC, snapshot_id DESC) = 1
