SELECT count(*) AS rides FROM trips WHERE daypart = 'day'
