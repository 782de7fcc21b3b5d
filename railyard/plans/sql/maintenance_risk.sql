-- High, medium or low risk by total downtime against the mean total.
WITH m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance), d AS (SELECT wagon_id, sum(downtime_days)::HUGEINT AS total FROM m GROUP BY wagon_id), a AS (SELECT sum(total) AS s, count(total) AS k FROM d) SELECT wagon_id, total::BIGINT AS total_downtime, CASE WHEN total * k * 10 > 15 * s THEN 'high risk' WHEN total * k * 10 < 7 * s THEN 'low risk' ELSE 'medium risk' END AS maintenance_risk FROM d, a
