-- The first five trip rows by trip_id then recorded_at.
SELECT * FROM trips ORDER BY trip_id, recorded_at LIMIT 5
