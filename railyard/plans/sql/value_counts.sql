-- Frequency of each non-NULL value of nine categorical columns.
SELECT 'wagons' AS table_name, 'wagon_type' AS column_name, wagon_type::VARCHAR AS value, count(*)::BIGINT AS count FROM wagons WHERE wagon_type IS NOT NULL GROUP BY wagon_type
UNION ALL
SELECT 'wagons' AS table_name, 'status' AS column_name, status::VARCHAR AS value, count(*)::BIGINT AS count FROM wagons WHERE status IS NOT NULL GROUP BY status
UNION ALL
SELECT 'cargo' AS table_name, 'cargo_type' AS column_name, cargo_type::VARCHAR AS value, count(*)::BIGINT AS count FROM cargo WHERE cargo_type IS NOT NULL GROUP BY cargo_type
UNION ALL
SELECT 'maintenance' AS table_name, 'maintenance_type' AS column_name, maintenance_type::VARCHAR AS value, count(*)::BIGINT AS count FROM maintenance WHERE maintenance_type IS NOT NULL GROUP BY maintenance_type
UNION ALL
SELECT 'maintenance' AS table_name, 'wagon_id' AS column_name, wagon_id::VARCHAR AS value, count(*)::BIGINT AS count FROM maintenance WHERE wagon_id IS NOT NULL GROUP BY wagon_id
UNION ALL
SELECT 'routes' AS table_name, 'zone' AS column_name, zone::VARCHAR AS value, count(*)::BIGINT AS count FROM routes WHERE zone IS NOT NULL GROUP BY zone
UNION ALL
SELECT 'routes' AS table_name, 'source' AS column_name, source::VARCHAR AS value, count(*)::BIGINT AS count FROM routes WHERE source IS NOT NULL GROUP BY source
UNION ALL
SELECT 'routes' AS table_name, 'destination' AS column_name, destination::VARCHAR AS value, count(*)::BIGINT AS count FROM routes WHERE destination IS NOT NULL GROUP BY destination
UNION ALL
SELECT 'trips' AS table_name, 'trip_status' AS column_name, trip_status::VARCHAR AS value, count(*)::BIGINT AS count FROM trips WHERE trip_status IS NOT NULL GROUP BY trip_status
