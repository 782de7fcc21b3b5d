-- Wagons ranked by total downtime days with share and cumulative share.
WITH m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance),
w AS (SELECT wagon_id, sum(downtime_days)::BIGINT AS downtime_days FROM m WHERE wagon_id IS NOT NULL GROUP BY wagon_id HAVING sum(downtime_days) > 0),
r AS (SELECT *, row_number() OVER (ORDER BY downtime_days DESC, wagon_id) AS position,
             sum(downtime_days) OVER (ORDER BY downtime_days DESC, wagon_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(downtime_days) OVER () AS total FROM w)
SELECT wagon_id, downtime_days, position::BIGINT AS position,
       ((200 * 100 * downtime_days::HUGEINT + total) // (2 * total::HUGEINT))::DOUBLE / 100 AS share_pct,
       ((200 * 100 * cum::HUGEINT + total) // (2 * total::HUGEINT))::DOUBLE / 100 AS cumulative_pct
FROM r
