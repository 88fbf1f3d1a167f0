-- The first element of each snapshot row, all null where it has none.
SELECT snapshot_id, name, reservations_count, light, total_bases, free_bases, number, longitude,
       no_available, address, latitude, dock_bikes, id
FROM station_snapshots
LEFT JOIN (SELECT DISTINCT * FROM records WHERE place = 1) USING (snapshot_id)
