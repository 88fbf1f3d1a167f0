SELECT nullif(regexp_extract(source_file, '([0-9]{6})\.json$', 1), '') AS period,
       count(*) AS snapshots, coalesce(sum(len(stations)), 0)::BIGINT AS station_records,
       len(list_distinct(flatten(list([s.id FOR s IN stations])))) AS stations
FROM station_snapshots
GROUP BY period
