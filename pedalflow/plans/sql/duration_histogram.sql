SELECT *, sum(share) OVER (PARTITION BY daypart ORDER BY from_minute) AS cumulative_share
FROM (SELECT daypart, least(5 * (travel_time // 300), 120) AS from_minute, count(*) AS rides,
             count(*) / sum(count(*)) OVER (PARTITION BY daypart) AS share
      FROM trips
      WHERE daypart IS NOT NULL AND travel_time >= 0
      GROUP BY daypart, from_minute)
