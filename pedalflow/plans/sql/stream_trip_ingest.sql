SELECT period, coalesce(reason, 'loaded') AS outcome, count(*) AS lines,
       coalesce(sum(TRY_CAST(doc ->> 'travel_time' AS INT)) FILTER (reason IS NULL), 0)::BIGINT
           AS travel_seconds
FROM checked_lines
GROUP BY period, outcome
