-- Each known route's distance beside its rounded mean delay.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1), td AS (SELECT *, actual_duration_hrs - planned_duration_hrs AS delay_hr FROM latest)
SELECT r.route_id, r.distance_km,
       CASE WHEN count(t.delay_hr) > 0 THEN (sign(sum(t.delay_hr)) * ((200 * abs(sum(t.delay_hr))::HUGEINT + count(t.delay_hr)) // (2 * count(t.delay_hr)::HUGEINT)))::DOUBLE / 100 END AS avg_delay
FROM td t JOIN routes r ON t.route_id = r.route_id
GROUP BY r.route_id, r.distance_km
