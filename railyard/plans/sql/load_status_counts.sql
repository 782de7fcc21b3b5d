-- Loaded trips per exact load class, saved-report labels.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
c AS (SELECT DISTINCT consignment_id, trip_id, cargo_type, weight_tons FROM cargo),
loads AS (SELECT trip_id, sum(weight_tons) AS load FROM c GROUP BY trip_id),
lt AS (SELECT t.trip_id, t.wagon_id, t.route_id, w.capacity_tons, l.load, t.actual_duration_hrs - t.planned_duration_hrs AS delay_hr
       FROM latest t JOIN loads l ON t.trip_id = l.trip_id JOIN wagons w ON t.wagon_id = w.wagon_id) SELECT CASE WHEN lt.capacity_tons > 0 AND 100 * lt.load > 100 * lt.capacity_tons THEN 'OVERLOAD' WHEN lt.capacity_tons > 0 AND 100 * lt.load < 70 * lt.capacity_tons THEN 'utilization' ELSE 'OPTIMAL' END AS load_status, count(*)::BIGINT AS trip_count FROM lt GROUP BY 1
