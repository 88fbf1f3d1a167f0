SELECT daypart, age, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY daypart) AS share
FROM trips
WHERE daypart IS NOT NULL
GROUP BY daypart, age
