-- Delay count, rate, mean and maximum per known route, over the latest record of each trip.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1), td AS (SELECT *, actual_duration_hrs - planned_duration_hrs AS delay_hr FROM latest)
SELECT r.route_id, r.source, r.destination,
       count(*)::BIGINT AS total_trips,
       count(*) FILTER (WHERE t.delay_hr > 0)::BIGINT AS delay_trips,
       (((200 * 100 * count(*) FILTER (WHERE t.delay_hr > 0)::HUGEINT + count(*)) // (2 * count(*)::HUGEINT)))::DOUBLE / 100 AS delay_percentage,
       CASE WHEN count(t.delay_hr) > 0 THEN (sign(sum(t.delay_hr)) * ((200 * abs(sum(t.delay_hr))::HUGEINT + count(t.delay_hr)) // (2 * count(t.delay_hr)::HUGEINT)))::DOUBLE / 100 END AS avg_delay_hr,
       max(t.delay_hr)::INT AS max_delay_hr
FROM td t JOIN routes r ON t.route_id = r.route_id
GROUP BY r.route_id, r.source, r.destination
