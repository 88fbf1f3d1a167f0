SELECT year, month, lower(strftime(make_date(2000, month::INT, 1), '%b')) AS label,
       rides, active_days, rides / active_days AS avg_daily_rides
FROM months
