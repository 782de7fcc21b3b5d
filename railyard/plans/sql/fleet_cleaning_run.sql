-- Every change that gives labels one spelling and mends ids typed in another case or with spaces around them.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
loads AS (SELECT DISTINCT * FROM cargo), events AS (SELECT DISTINCT * FROM maintenance),
labels AS (
  SELECT 'wagons' AS table_name, 'wagon_type' AS column_name, wagon_type AS old_value FROM wagons
  UNION ALL SELECT 'wagons' AS table_name, 'status' AS column_name, status AS old_value FROM wagons
  UNION ALL SELECT 'routes' AS table_name, 'zone' AS column_name, zone AS old_value FROM routes
  UNION ALL SELECT 'trips' AS table_name, 'trip_status' AS column_name, trip_status AS old_value FROM latest
  UNION ALL SELECT 'cargo' AS table_name, 'cargo_type' AS column_name, cargo_type AS old_value FROM loads
  UNION ALL SELECT 'maintenance' AS table_name, 'maintenance_type' AS column_name, maintenance_type AS old_value FROM events
), spellings AS (
  SELECT table_name, column_name, lower(trim(old_value)) AS label, trim(old_value) AS spelling, count(*) AS n FROM labels WHERE old_value IS NOT NULL GROUP BY ALL
), chosen AS (
  SELECT * FROM spellings QUALIFY row_number() OVER (PARTITION BY table_name, column_name, label ORDER BY n DESC, spelling) = 1
), ids AS (SELECT 'wagon_id' AS column_name, wagon_id AS id FROM wagons UNION SELECT 'route_id', route_id FROM routes),
alone AS (SELECT column_name, lower(trim(id)) AS folded, min(id) AS id FROM ids GROUP BY ALL HAVING count(*) = 1),
refs AS (
  SELECT 'trips' AS table_name, 'wagon_id' AS column_name, wagon_id AS old_value FROM latest
  UNION ALL SELECT 'trips' AS table_name, 'route_id' AS column_name, route_id AS old_value FROM latest
  UNION ALL SELECT 'maintenance' AS table_name, 'wagon_id' AS column_name, wagon_id AS old_value FROM events
)
SELECT table_name, column_name, old_value, spelling AS new_value, count(*) AS row_count
FROM labels JOIN chosen USING (table_name, column_name) WHERE lower(trim(old_value)) = label AND old_value <> spelling GROUP BY ALL
UNION ALL
SELECT table_name, column_name, old_value, id, count(*)
FROM refs JOIN alone USING (column_name) WHERE lower(trim(old_value)) = folded AND (column_name, old_value) NOT IN (SELECT (column_name, id) FROM ids) GROUP BY ALL
