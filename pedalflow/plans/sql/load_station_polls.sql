SELECT * FROM polled_stations
