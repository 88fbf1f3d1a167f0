SELECT rank, station, rides FROM rankings WHERE role = 'end' ORDER BY rank
