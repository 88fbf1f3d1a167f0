SELECT year, month, day, count(*) AS rides
FROM trips
WHERE regexp_matches(text, '^[0-9]{4}-03-[0-9]{2}')
GROUP BY ALL
