-- The delivered rows that have a real start.
SELECT * FROM trips WHERE started_at IS NOT NULL
