SELECT EXISTS (SELECT 1 FROM rankings
               WHERE role = 'end' AND rank = 1 AND station IS NOT DISTINCT FROM id)
           AS is_top_station,
       count(*) AS records
FROM first_records
GROUP BY ALL
