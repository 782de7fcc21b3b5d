-- Delay rate and mean delay per (source, destination) station pair.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1), td AS (SELECT *, actual_duration_hrs - planned_duration_hrs AS delay_hr FROM latest)
SELECT r.source, r.destination,
       count(DISTINCT r.route_id)::BIGINT AS routes,
       count(*)::BIGINT AS total_trips,
       count(*) FILTER (WHERE t.delay_hr > 0)::BIGINT AS delayed_trips,
       (((200 * 100 * count(*) FILTER (WHERE t.delay_hr > 0)::HUGEINT + count(*)) // (2 * count(*)::HUGEINT)))::DOUBLE / 100 AS delay_pct,
       CASE WHEN count(t.delay_hr) > 0 THEN (sign(sum(t.delay_hr)) * ((200 * abs(sum(t.delay_hr))::HUGEINT + count(t.delay_hr)) // (2 * count(t.delay_hr)::HUGEINT)))::DOUBLE / 100 END AS avg_delay_hr
FROM td t JOIN routes r ON t.route_id = r.route_id
GROUP BY r.source, r.destination
