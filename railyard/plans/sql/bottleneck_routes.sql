-- Routes whose rounded delay rate exceeds 40% and rounded mean delay exceeds 6 hours.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1), td AS (SELECT *, actual_duration_hrs - planned_duration_hrs AS delay_hr FROM latest),
x AS (
  SELECT r.route_id, r.source, r.destination,
         count(*)::BIGINT AS total_trips,
         (((200 * 100 * count(*) FILTER (WHERE t.delay_hr > 0)::HUGEINT + count(*)) // (2 * count(*)::HUGEINT)))::DOUBLE / 100 AS delay_pct,
         CASE WHEN count(t.delay_hr) > 0 THEN (sign(sum(t.delay_hr)) * ((200 * abs(sum(t.delay_hr))::HUGEINT + count(t.delay_hr)) // (2 * count(t.delay_hr)::HUGEINT)))::DOUBLE / 100 END AS avg_delay
  FROM td t JOIN routes r ON t.route_id = r.route_id
  GROUP BY r.route_id, r.source, r.destination)
SELECT * FROM x WHERE delay_pct > 40 AND avg_delay > 6
