-- Rides per month as the dates are written.
SELECT year, month, count(*) AS rides, count(DISTINCT day) AS active_days
FROM trips
WHERE regexp_matches(text, '^[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}')
GROUP BY ALL
