-- Mean trips per wagon in each quarter of wagons ranked by mean whole-hour idle gap.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
l AS (SELECT * FROM latest WHERE wagon_id IS NOT NULL),
g AS (SELECT wagon_id, date_sub('hour', lag(arrival_time) OVER (PARTITION BY wagon_id ORDER BY departure_time, trip_id), departure_time) AS gap FROM l),
pw AS (SELECT wagon_id, sum(gap)::HUGEINT AS s, count(gap)::HUGEINT AS c FROM g WHERE gap IS NOT NULL GROUP BY wagon_id),
tc AS (SELECT wagon_id, count(*) AS trips FROM l GROUP BY wagon_id),
r AS (SELECT pw.*, tc.trips, row_number() OVER (ORDER BY s::DOUBLE / c, pw.wagon_id) AS p, count(*) OVER () AS n
      FROM pw JOIN tc USING (wagon_id)),
b AS (SELECT *, ((4 * p + n - 1) // n)::INT AS band FROM r)
SELECT band, count(*)::BIGINT AS wagons,
       (sign(arg_min(s, s::DOUBLE / c)) * ((200 * abs(arg_min(s, s::DOUBLE / c)) + arg_min(c, s::DOUBLE / c)) // (2 * arg_min(c, s::DOUBLE / c))))::DOUBLE / 100 AS min_avg_idle,
       (sign(arg_max(s, s::DOUBLE / c)) * ((200 * abs(arg_max(s, s::DOUBLE / c)) + arg_max(c, s::DOUBLE / c)) // (2 * arg_max(c, s::DOUBLE / c))))::DOUBLE / 100 AS max_avg_idle,
       ((200 * sum(trips)::HUGEINT + count(*)) // (2 * count(*)::HUGEINT))::DOUBLE / 100 AS avg_trips
FROM b GROUP BY band
