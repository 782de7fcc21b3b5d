-- NULL and dangling references of trips, cargo and maintenance.
SELECT 'trips.wagon_id' AS reference, count_if(wagon_id IS NULL)::BIGINT AS null_rows, count_if(wagon_id IS NOT NULL AND wagon_id NOT IN (SELECT wagon_id FROM wagons WHERE wagon_id IS NOT NULL))::BIGINT AS orphan_rows, count(DISTINCT CASE WHEN wagon_id NOT IN (SELECT wagon_id FROM wagons WHERE wagon_id IS NOT NULL) THEN wagon_id END)::BIGINT AS orphan_values FROM trips
UNION ALL
SELECT 'trips.route_id' AS reference, count_if(route_id IS NULL)::BIGINT AS null_rows, count_if(route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM routes WHERE route_id IS NOT NULL))::BIGINT AS orphan_rows, count(DISTINCT CASE WHEN route_id NOT IN (SELECT route_id FROM routes WHERE route_id IS NOT NULL) THEN route_id END)::BIGINT AS orphan_values FROM trips
UNION ALL
SELECT 'cargo.trip_id' AS reference, count_if(trip_id IS NULL)::BIGINT AS null_rows, count_if(trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL))::BIGINT AS orphan_rows, count(DISTINCT CASE WHEN trip_id NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL) THEN trip_id END)::BIGINT AS orphan_values FROM cargo
UNION ALL
SELECT 'maintenance.wagon_id' AS reference, count_if(wagon_id IS NULL)::BIGINT AS null_rows, count_if(wagon_id IS NOT NULL AND wagon_id NOT IN (SELECT wagon_id FROM wagons WHERE wagon_id IS NOT NULL))::BIGINT AS orphan_rows, count(DISTINCT CASE WHEN wagon_id NOT IN (SELECT wagon_id FROM wagons WHERE wagon_id IS NOT NULL) THEN wagon_id END)::BIGINT AS orphan_values FROM maintenance
