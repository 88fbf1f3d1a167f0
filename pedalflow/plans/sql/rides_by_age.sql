SELECT age, label, coalesce(rides, 0) AS rides
FROM (VALUES (0, 'undefined'), (1, '0-16'), (2, '17-18'), (3, '19-26'), (4, '27-40'),
             (5, '41-65'), (6, 'over 65')) AS bands (age, label)
FULL JOIN (SELECT agerange AS age, count(*) AS rides FROM raw_trips GROUP BY ALL) USING (age)
ORDER BY age NULLS LAST
