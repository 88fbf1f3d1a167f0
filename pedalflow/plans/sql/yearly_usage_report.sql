WITH loaded AS (
    SELECT *, CASE WHEN hour[1:2] BETWEEN '06' AND '18' THEN 'day' ELSE 'night' END AS part
    FROM loaded_year
), by_month AS (
    SELECT month, count(*) AS n, count(*) / count(DISTINCT day) AS per_day
    FROM loaded
    GROUP BY month
)
SELECT report, daypart, item, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY report, daypart) AS measure
FROM (SELECT 'user_type' AS report, unnest(['all', part]) AS daypart, user_type::VARCHAR AS item
      FROM loaded
      UNION ALL SELECT 'age', unnest(['all', part]), age::VARCHAR FROM loaded
      UNION ALL SELECT 'daypart', 'all', part FROM loaded)
GROUP BY report, daypart, item
UNION ALL
SELECT report, 'all', station::VARCHAR, count(*),
       row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, station NULLS LAST) AS rank
FROM (SELECT 'top_start' AS report, start_station AS station FROM loaded
      UNION ALL SELECT 'top_end', end_station FROM loaded)
GROUP BY report, station
QUALIFY rank <= 10
UNION ALL
SELECT 'month', 'all', month, n, per_day FROM by_month
UNION ALL
SELECT 'season', 'all', ['winter', 'spring', 'summer', 'autumn'][(month::INT + 2) // 3] AS season,
       sum(n)::BIGINT, sum(per_day)
FROM by_month
GROUP BY season
