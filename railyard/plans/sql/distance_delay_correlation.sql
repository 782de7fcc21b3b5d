-- Pearson correlation of route distance and trip delay over trips with both known.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1), td AS (SELECT *, actual_duration_hrs - planned_duration_hrs AS delay_hr FROM latest),
p AS (SELECT r.distance_km::DOUBLE AS x, t.delay_hr::DOUBLE AS y
      FROM td t JOIN routes r ON t.route_id = r.route_id
      WHERE r.distance_km IS NOT NULL AND t.delay_hr IS NOT NULL)
SELECT count(*)::BIGINT AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson_r
FROM p
