-- Exact repeats and key repeats per fleet table.
SELECT 'wagons' AS table_name, (SELECT count(*) FROM wagons)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM wagons))::BIGINT AS distinct_row_count,
  ((SELECT count(*) FROM wagons) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wagons)))::BIGINT AS duplicate_rows, 'wagon_id' AS key_column,
  (SELECT count(*) FROM wagons WHERE wagon_id IS NULL)::BIGINT AS null_keys,
  (SELECT count(*) FROM (SELECT wagon_id FROM wagons WHERE wagon_id IS NOT NULL GROUP BY wagon_id HAVING count(*) > 1))::BIGINT AS repeated_keys,
  (SELECT count(*) FROM (SELECT wagon_id FROM (SELECT DISTINCT * FROM wagons) WHERE wagon_id IS NOT NULL GROUP BY wagon_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'routes' AS table_name, (SELECT count(*) FROM routes)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM routes))::BIGINT AS distinct_row_count,
  ((SELECT count(*) FROM routes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM routes)))::BIGINT AS duplicate_rows, 'route_id' AS key_column,
  (SELECT count(*) FROM routes WHERE route_id IS NULL)::BIGINT AS null_keys,
  (SELECT count(*) FROM (SELECT route_id FROM routes WHERE route_id IS NOT NULL GROUP BY route_id HAVING count(*) > 1))::BIGINT AS repeated_keys,
  (SELECT count(*) FROM (SELECT route_id FROM (SELECT DISTINCT * FROM routes) WHERE route_id IS NOT NULL GROUP BY route_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'trips' AS table_name, (SELECT count(*) FROM trips)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM trips))::BIGINT AS distinct_row_count,
  ((SELECT count(*) FROM trips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips)))::BIGINT AS duplicate_rows, 'trip_id' AS key_column,
  (SELECT count(*) FROM trips WHERE trip_id IS NULL)::BIGINT AS null_keys,
  (SELECT count(*) FROM (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1))::BIGINT AS repeated_keys,
  (SELECT count(*) FROM (SELECT trip_id FROM (SELECT DISTINCT * FROM trips) WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'cargo' AS table_name, (SELECT count(*) FROM cargo)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM cargo))::BIGINT AS distinct_row_count,
  ((SELECT count(*) FROM cargo) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cargo)))::BIGINT AS duplicate_rows, 'consignment_id' AS key_column,
  (SELECT count(*) FROM cargo WHERE consignment_id IS NULL)::BIGINT AS null_keys,
  (SELECT count(*) FROM (SELECT consignment_id FROM cargo WHERE consignment_id IS NOT NULL GROUP BY consignment_id HAVING count(*) > 1))::BIGINT AS repeated_keys,
  (SELECT count(*) FROM (SELECT consignment_id FROM (SELECT DISTINCT * FROM cargo) WHERE consignment_id IS NOT NULL GROUP BY consignment_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'maintenance' AS table_name, (SELECT count(*) FROM maintenance)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM maintenance))::BIGINT AS distinct_row_count,
  ((SELECT count(*) FROM maintenance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM maintenance)))::BIGINT AS duplicate_rows, 'maintenance_id' AS key_column,
  (SELECT count(*) FROM maintenance WHERE maintenance_id IS NULL)::BIGINT AS null_keys,
  (SELECT count(*) FROM (SELECT maintenance_id FROM maintenance WHERE maintenance_id IS NOT NULL GROUP BY maintenance_id HAVING count(*) > 1))::BIGINT AS repeated_keys,
  (SELECT count(*) FROM (SELECT maintenance_id FROM (SELECT DISTINCT * FROM maintenance) WHERE maintenance_id IS NOT NULL GROUP BY maintenance_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
