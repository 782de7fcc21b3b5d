-- Row and column counts of each fleet table.
SELECT 'wagons' AS table_name, count(*)::BIGINT AS row_count, 6::INT AS column_count FROM wagons
UNION ALL
SELECT 'routes' AS table_name, count(*)::BIGINT AS row_count, 5::INT AS column_count FROM routes
UNION ALL
SELECT 'trips' AS table_name, count(*)::BIGINT AS row_count, 9::INT AS column_count FROM trips
UNION ALL
SELECT 'cargo' AS table_name, count(*)::BIGINT AS row_count, 4::INT AS column_count FROM cargo
UNION ALL
SELECT 'maintenance' AS table_name, count(*)::BIGINT AS row_count, 6::INT AS column_count FROM maintenance
