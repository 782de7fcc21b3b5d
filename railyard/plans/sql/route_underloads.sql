-- Loaded trips per known route and those below 70%.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
c AS (SELECT DISTINCT consignment_id, trip_id, cargo_type, weight_tons FROM cargo),
loads AS (SELECT trip_id, sum(weight_tons) AS load FROM c GROUP BY trip_id),
lt AS (SELECT t.trip_id, t.wagon_id, t.route_id, w.capacity_tons, l.load, t.actual_duration_hrs - t.planned_duration_hrs AS delay_hr
       FROM latest t JOIN loads l ON t.trip_id = l.trip_id JOIN wagons w ON t.wagon_id = w.wagon_id) SELECT lt.route_id, count(*)::BIGINT AS total_trip, count_if(coalesce(capacity_tons > 0 AND 100 * load < 70 * capacity_tons, false))::BIGINT AS underutilized_trips FROM lt JOIN routes r ON lt.route_id = r.route_id GROUP BY lt.route_id
