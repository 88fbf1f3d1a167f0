SELECT rank, station, rides FROM rankings WHERE role = 'start' ORDER BY rank
