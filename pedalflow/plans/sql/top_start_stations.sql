SELECT rank, station, rides FROM rankings WHERE role = 'start' AND rank <= 10
