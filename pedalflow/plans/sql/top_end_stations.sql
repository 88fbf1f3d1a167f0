SELECT rank, station, rides FROM rankings WHERE role = 'end' AND rank <= 10
