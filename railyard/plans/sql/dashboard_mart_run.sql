-- Every trip with its wagon, route, delay, load, idle time before it and maintenance risk.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
c AS (SELECT trip_id, sum(weight_tons) AS load, true AS loaded FROM (SELECT DISTINCT consignment_id, trip_id, weight_tons FROM cargo) GROUP BY trip_id),
d AS (SELECT wagon_id, sum(downtime_days)::HUGEINT AS total FROM (SELECT DISTINCT maintenance_id, wagon_id, downtime_days FROM maintenance) GROUP BY wagon_id),
a AS (SELECT sum(total) AS s, count(total) AS k FROM d),
risk AS (SELECT wagon_id, CASE WHEN total * k * 10 > 15 * s THEN 'high risk' WHEN total * k * 10 < 7 * s THEN 'low risk' ELSE 'medium risk' END AS risk FROM d, a),
idle AS (SELECT *, CASE WHEN wagon_id IS NOT NULL THEN
           epoch_us(departure_time - lag(arrival_time) OVER (PARTITION BY wagon_id ORDER BY departure_time, trip_id))::DOUBLE / 3600000000.0 END AS idle_hours FROM latest)
SELECT t.trip_id, t.departure_time, t.wagon_id, upper(regexp_replace(w.wagon_type, '^\s+|\s+$', '', 'g')), t.route_id, r.source, r.destination,
       array_to_string(list_transform(string_split(lower(regexp_replace(r.zone, '^\s+|\s+$', '', 'g')), ' '), lambda x: upper(left(x, 1)) || substr(x, 2)), ' '),
       t.actual_duration_hrs - t.planned_duration_hrs, c.load,
       CASE WHEN c.loaded AND w.wagon_id IS NOT NULL THEN
         CASE WHEN w.capacity_tons > 0 AND c.load > w.capacity_tons THEN 'overloaded'
              WHEN w.capacity_tons > 0 AND 100 * c.load < 70 * w.capacity_tons THEN 'underutilized' ELSE 'optimal' END END,
       t.idle_hours, risk.risk
FROM idle t LEFT JOIN c ON t.trip_id = c.trip_id LEFT JOIN wagons w ON t.wagon_id = w.wagon_id LEFT JOIN routes r ON t.route_id = r.route_id
LEFT JOIN risk ON t.wagon_id = risk.wagon_id
