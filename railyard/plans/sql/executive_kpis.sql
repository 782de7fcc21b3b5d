-- One row of the dashboard's key figures.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1), m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance), c AS (SELECT DISTINCT consignment_id, trip_id, cargo_type, weight_tons FROM cargo),
d AS (SELECT count(*)::BIGINT AS total_trips, count(*) FILTER (WHERE actual_duration_hrs - planned_duration_hrs > 0) AS dl,
             sum(actual_duration_hrs - planned_duration_hrs) AS ds, count(actual_duration_hrs - planned_duration_hrs) AS dc,
             count(DISTINCT wagon_id) + max(CASE WHEN wagon_id IS NULL THEN 1 ELSE 0 END) AS groups FROM latest),
g AS (SELECT wagon_id, date_sub('hour', lag(arrival_time) OVER (PARTITION BY wagon_id ORDER BY departure_time, trip_id), departure_time) AS gap FROM latest),
iw AS (SELECT sum(gap)::DOUBLE / count(gap) AS mean_gap FROM g WHERE gap IS NOT NULL GROUP BY wagon_id),
i AS (SELECT round(avg(mean_gap), 2) AS avg_idle_hr FROM iw),
loads AS (SELECT trip_id, sum(weight_tons) AS load FROM c GROUP BY trip_id),
lt AS (SELECT w.capacity_tons, l.load FROM latest t JOIN loads l ON t.trip_id = l.trip_id JOIN wagons w ON t.wagon_id = w.wagon_id),
lc AS (SELECT count_if(coalesce(capacity_tons > 0 AND 100 * load > 100 * capacity_tons, false))::BIGINT AS overloaded_trips,
              count_if(coalesce(capacity_tons > 0 AND 100 * load < 70 * capacity_tons, false))::BIGINT AS underutilized_trips FROM lt),
dt AS (SELECT coalesce(sum(downtime_days), 0)::BIGINT AS downtime_days FROM m),
tot AS (SELECT wagon_id, sum(downtime_days)::HUGEINT AS total FROM m GROUP BY wagon_id),
av AS (SELECT sum(total) AS s, count(total) AS k FROM tot),
risk AS (SELECT CASE WHEN total * k * 10 > 15 * s THEN 'high risk' ELSE 'other' END AS label FROM tot, av),
r AS (SELECT count_if(label = 'high risk')::BIGINT AS high_risk_wagons, CASE WHEN (count(*)) <> 0 THEN (sign(100 * count_if(label = 'high risk')) * ((200 * abs((100 * count_if(label = 'high risk'))::HUGEINT) + (count(*))) // (2 * (count(*))::HUGEINT)))::DOUBLE / 100 END AS high_risk_pct FROM risk),
x AS (SELECT d.total_trips, CASE WHEN (d.total_trips) <> 0 THEN (sign(100 * d.dl) * ((200 * abs((100 * d.dl)::HUGEINT) + (d.total_trips)) // (2 * (d.total_trips)::HUGEINT)))::DOUBLE / 100 END AS delay_pct, CASE WHEN (d.dc) <> 0 THEN (sign(d.ds) * ((200 * abs((d.ds)::HUGEINT) + (d.dc)) // (2 * (d.dc)::HUGEINT)))::DOUBLE / 100 END AS avg_delay_hr,
             CASE WHEN (d.groups) <> 0 THEN (sign(d.total_trips) * ((200 * abs((d.total_trips)::HUGEINT) + (d.groups)) // (2 * (d.groups)::HUGEINT)))::DOUBLE / 100 END AS avg_trips_per_wagon, i.avg_idle_hr, lc.overloaded_trips, lc.underutilized_trips,
             dt.downtime_days, r.high_risk_wagons, r.high_risk_pct FROM d, i, lc, dt, r)
SELECT *, CASE WHEN delay_pct > 40 OR high_risk_pct > 15 THEN 'High Risk' WHEN delay_pct > 20 OR high_risk_pct > 5 THEN 'Medium Risk' ELSE 'Healthy' END AS operational_health FROM x
