-- Wagons ranked by positive delay hours with share and cumulative share.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1), td AS (SELECT *, actual_duration_hrs - planned_duration_hrs AS delay_hr FROM latest),
w AS (SELECT wagon_id, sum(delay_hr)::BIGINT AS delay_hours FROM td WHERE wagon_id IS NOT NULL AND delay_hr > 0 GROUP BY wagon_id),
r AS (SELECT *, row_number() OVER (ORDER BY delay_hours DESC, wagon_id) AS position,
             sum(delay_hours) OVER (ORDER BY delay_hours DESC, wagon_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(delay_hours) OVER () AS total FROM w)
SELECT wagon_id, delay_hours, position::BIGINT AS position,
       ((200 * 100 * delay_hours::HUGEINT + total) // (2 * total::HUGEINT))::DOUBLE / 100 AS share_pct,
       ((200 * 100 * cum::HUGEINT + total) // (2 * total::HUGEINT))::DOUBLE / 100 AS cumulative_pct
FROM r
