WITH events AS (
    SELECT start_station AS station, started_at AS moment, -1 AS change FROM rides
    UNION ALL
    SELECT end_station, started_at + to_seconds(travel_time), 1 FROM rides WHERE travel_time >= 0
), needs AS (
    SELECT station, event_date, -least(min(balance), 0)::BIGINT AS bikes_needed,
           (greatest(max(balance), 0) - least(min(balance), 0))::BIGINT AS docks_needed
    FROM (SELECT station, moment::DATE AS event_date,
                 sum(change) OVER (PARTITION BY station, moment::DATE ORDER BY moment) AS balance
          FROM events
          WHERE station IS NOT NULL AND moment IS NOT NULL)
    GROUP BY ALL
), sizes AS (
    SELECT station, taken_at::DATE AS event_date,
           last(total_bases ORDER BY taken_at, snapshot_id) AS total_bases
    FROM readings WHERE total_bases > 0 GROUP BY ALL
)
SELECT needs.*, total_bases, docks_needed > total_bases AS too_small
FROM needs ASOF LEFT JOIN sizes USING (station, event_date)
