SELECT role, rank, station, rides FROM rankings ORDER BY role DESC, rank
