-- What each route adds to a month's change in the fleet's delay rate, by its own rate and by its traffic.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
counted AS (
  SELECT route_id, date_trunc('month', departure_time)::DATE AS m, count(*) AS n,
    count(*) FILTER (actual_duration_hrs - planned_duration_hrs > 0) AS late
  FROM latest WHERE route_id IN (SELECT route_id FROM routes) GROUP BY ALL
), fleet AS (SELECT m, sum(n) AS n, 100 * sum(late) / sum(n) AS rate FROM counted GROUP BY m),
months AS (SELECT b.m, a.m AS before, a.n AS n0, b.n AS n1, a.rate AS rate0, b.rate AS rate1 FROM fleet a JOIN fleet b ON b.m = a.m + INTERVAL 1 MONTH),
pairs AS (
  SELECT m.m, r.route_id, coalesce(a.n, 0) / n0 AS s0, coalesce(b.n, 0) / n1 AS s1, rate0 + rate1 AS rates,
    coalesce(100 * a.late / a.n, 100 * b.late / b.n) AS r0, coalesce(100 * b.late / b.n, 100 * a.late / a.n) AS r1
  FROM months m CROSS JOIN (SELECT DISTINCT route_id FROM routes) r
  LEFT JOIN counted a ON a.m = m.before AND a.route_id = r.route_id LEFT JOIN counted b ON b.m = m.m AND b.route_id = r.route_id
  WHERE a.n > 0 OR b.n > 0
)
SELECT year(m)::INT AS trip_year, month(m)::INT AS trip_month, route_id, round((s0 + s1) / 2 * (r1 - r0), 6) AS rate_effect,
  round((s1 - s0) * (r0 + r1 - rates) / 2, 6) AS traffic_effect
FROM pairs
