SELECT 'day' AS daypart, count(*) AS rides FROM trips t WHERE t.daypart = 'day'
UNION ALL
SELECT 'night', count(*) FROM trips t WHERE t.daypart = 'night'
