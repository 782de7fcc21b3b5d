-- Health verdict from the stored risk table.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1), m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance),
d AS (SELECT CASE WHEN (count(*)) <> 0 THEN (sign(100 * count(*) FILTER (WHERE actual_duration_hrs - planned_duration_hrs > 0)) * ((200 * abs((100 * count(*) FILTER (WHERE actual_duration_hrs - planned_duration_hrs > 0))::HUGEINT) + (count(*))) // (2 * (count(*))::HUGEINT)))::DOUBLE / 100 END AS delay_pct FROM latest),
tot AS (SELECT wagon_id, sum(downtime_days)::HUGEINT AS total FROM m GROUP BY wagon_id),
av AS (SELECT sum(total) AS s, count(total) AS k FROM tot),
risk AS (SELECT wagon_id, CASE WHEN total * k * 10 > 15 * s THEN 'high risk' WHEN total * k * 10 < 7 * s THEN 'low risk' ELSE 'medium risk' END AS label FROM tot, av),
r AS (SELECT CASE WHEN (count(*)) <> 0 THEN (sign(100 * count_if(label = 'high risk')) * ((200 * abs((100 * count_if(label = 'high risk'))::HUGEINT) + (count(*))) // (2 * (count(*))::HUGEINT)))::DOUBLE / 100 END AS high_risk_pct FROM risk) SELECT delay_pct, high_risk_pct, CASE WHEN delay_pct > 40 OR high_risk_pct > 15 THEN 'High Risk' WHEN delay_pct > 20 OR high_risk_pct > 5 THEN 'Medium Risk' ELSE 'Healthy' END AS operational_health FROM d, r

