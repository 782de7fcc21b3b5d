-- Row count of each fleet table.
SELECT 'wagons' AS table_name, count(*)::BIGINT AS row_count FROM wagons
UNION ALL
SELECT 'routes' AS table_name, count(*)::BIGINT AS row_count FROM routes
UNION ALL
SELECT 'trips' AS table_name, count(*)::BIGINT AS row_count FROM trips
UNION ALL
SELECT 'cargo' AS table_name, count(*)::BIGINT AS row_count FROM cargo
UNION ALL
SELECT 'maintenance' AS table_name, count(*)::BIGINT AS row_count FROM maintenance
