SELECT ride_month, source_file, count(*) AS rides,
       coalesce(sum(travel_time), 0)::BIGINT AS travel_seconds
FROM dated_trips
GROUP BY ride_month, source_file
