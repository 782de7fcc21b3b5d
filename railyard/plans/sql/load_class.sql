-- Loaded trips labelled on their rounded load percentage.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
c AS (SELECT DISTINCT consignment_id, trip_id, cargo_type, weight_tons FROM cargo),
loads AS (SELECT trip_id, sum(weight_tons) AS load FROM c GROUP BY trip_id),
lt AS (SELECT t.trip_id, t.wagon_id, t.route_id, w.capacity_tons, l.load, t.actual_duration_hrs - t.planned_duration_hrs AS delay_hr
       FROM latest t JOIN loads l ON t.trip_id = l.trip_id JOIN wagons w ON t.wagon_id = w.wagon_id), u AS (SELECT trip_id, wagon_id, capacity_tons, load::DECIMAL(22,2) AS total_load_tons, CASE WHEN capacity_tons <> 0 THEN (sign(load) * ((200 * abs((load * 100)::HUGEINT) + abs(capacity_tons)) // (2 * abs(capacity_tons)::HUGEINT)) * sign(capacity_tons))::DOUBLE / 100 END AS utilization_pct FROM lt) SELECT *, CASE WHEN utilization_pct > 100 THEN 'Overloaded' WHEN utilization_pct < 70 THEN 'underutilization' ELSE 'optimal' END AS load_status FROM u
