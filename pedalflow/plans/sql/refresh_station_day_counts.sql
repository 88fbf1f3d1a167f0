SELECT ride_date, start_station AS station,
       count(*) FILTER (NOT merged) AS rides_before, count(*) FILTER (merged) AS rides
FROM (SELECT ride_date, start_station, false AS merged FROM rides
      UNION ALL
      SELECT TRY_CAST(text[1:10] AS DATE), start_station, true
      FROM merged_rides
      WHERE regexp_full_match(text[1:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND regexp_full_match(text[12:19], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
WHERE ride_date >= DATE '0001-01-01'
GROUP BY ride_date, start_station
