SELECT user_type,
       CASE user_type WHEN 0 THEN 'undefined' WHEN 1 THEN 'annual'
                      WHEN 2 THEN 'occasional' WHEN 3 THEN 'employee' END AS label,
       count(*) AS rides
FROM raw_trips
GROUP BY user_type
ORDER BY user_type NULLS LAST
