SELECT coalesce(s.station, e.station) AS station, s.rank AS start_rank, e.rank AS end_rank,
       s.rank IS NOT NULL AND e.rank IS NOT NULL AS in_both
FROM (SELECT * FROM rankings WHERE role = 'start' AND rank <= 10) s
FULL JOIN (SELECT * FROM rankings WHERE role = 'end' AND rank <= 10) e
    ON s.station IS NOT DISTINCT FROM e.station
