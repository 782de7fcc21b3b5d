-- Registered wagons with more than 10 delayed trips and 15 downtime days.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance),
tw AS (SELECT wagon_id, count(*) AS n, count(*) FILTER (WHERE actual_duration_hrs - planned_duration_hrs > 0) AS d,
              sum(actual_duration_hrs - planned_duration_hrs) AS ds, count(actual_duration_hrs - planned_duration_hrs) AS dc
       FROM latest WHERE wagon_id IS NOT NULL GROUP BY wagon_id),
mw AS (SELECT wagon_id, count(*) AS ev, sum(downtime_days) AS dt FROM m WHERE wagon_id IS NOT NULL GROUP BY wagon_id), a AS (SELECT w.wagon_id, coalesce(tw.n, 0)::BIGINT AS total_trips, coalesce(tw.d, 0)::BIGINT AS delay_trips, mw.dt::BIGINT AS downtime_days, CASE WHEN (tw.dc) <> 0 THEN (sign(tw.ds) * ((200 * abs((tw.ds)::HUGEINT) + (tw.dc)) // (2 * (tw.dc)::HUGEINT)))::DOUBLE / 100 END AS avg_delay FROM wagons w LEFT JOIN tw ON w.wagon_id = tw.wagon_id LEFT JOIN mw ON w.wagon_id = mw.wagon_id) SELECT * FROM a WHERE delay_trips > 10 AND downtime_days > 15
