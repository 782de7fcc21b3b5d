-- Per known route: months with trips, months in which it was a bottleneck (rounded rate > 40% and rounded mean > 6 h), and their share.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1), td AS (SELECT *, actual_duration_hrs - planned_duration_hrs AS delay_hr FROM latest),
x AS (
  SELECT r.route_id, r.source, r.destination, date_trunc('month', t.departure_time) AS month,
         count(*)::BIGINT AS trips,
         (((200 * 100 * (count(*) FILTER (WHERE t.delay_hr > 0))::HUGEINT + count(*)) // (2 * count(*)::HUGEINT)))::DOUBLE / 100 AS delay_pct,
         CASE WHEN count(t.delay_hr) > 0 THEN (sign(sum(t.delay_hr)) * ((200 * abs(sum(t.delay_hr))::HUGEINT + count(t.delay_hr)) // (2 * count(t.delay_hr)::HUGEINT)))::DOUBLE / 100 END AS avg_delay
  FROM td t JOIN routes r ON t.route_id = r.route_id
  GROUP BY 1, 2, 3, 4),
g AS (
  SELECT route_id, source, destination, sum(trips)::BIGINT AS total_trips, count(*)::BIGINT AS active_months,
         (count(*) FILTER (WHERE delay_pct > 40 AND avg_delay > 6))::BIGINT AS bottleneck_months
  FROM x GROUP BY 1, 2, 3)
SELECT route_id, source, destination, total_trips, active_months, bottleneck_months,
       ((200 * 100 * bottleneck_months::HUGEINT + active_months) // (2 * active_months::HUGEINT))::DOUBLE / 100 AS bottleneck_month_pct
FROM g
