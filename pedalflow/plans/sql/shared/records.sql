-- Every element of every station list, with its coordinates as numbers.
SELECT snapshot_id, taken_at, place,
       nullif(regexp_extract(source_file, '([0-9]{6})\.json$', 1), '') AS period,
       s.activate, s.name, s.reservations_count, s.light, s.total_bases, s.free_bases, s.number,
       CASE WHEN regexp_full_match(s.longitude, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN TRY_CAST(s.longitude AS DOUBLE) END AS longitude,
       s.no_available, s.address,
       CASE WHEN regexp_full_match(s.latitude, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN TRY_CAST(s.latitude AS DOUBLE) END AS latitude,
       s.dock_bikes, s.id
FROM (SELECT snapshot_id, taken_at, source_file,
             unnest(stations) AS s, generate_subscripts(stations, 1) AS place
      FROM station_snapshots)
