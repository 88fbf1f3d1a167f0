WITH coded AS (
    SELECT CASE WHEN regexp_full_match(trim(zip_code, ' '), '[0-9]{5}')
                THEN trim(zip_code, ' ') END AS zip, daypart, start_station
    FROM dated_trips
), favourites AS (
    SELECT zip, start_station, count(*) AS n
    FROM coded
    WHERE start_station IS NOT NULL
    GROUP BY zip, start_station
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY n DESC, start_station) = 1
)
SELECT c.zip AS zip_code, count(*) AS rides, avg((daypart = 'night')::INT) AS night_share,
       f.start_station AS top_station, coalesce(f.n, 0) AS top_station_rides
FROM coded c
LEFT JOIN favourites f ON c.zip IS NOT DISTINCT FROM f.zip
GROUP BY ALL
