-- One row per registered wagon: trips, mean delay, mean idle, events, downtime.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1), m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance),
tw AS (SELECT wagon_id, count(*) AS n, sum(actual_duration_hrs - planned_duration_hrs) AS ds, count(actual_duration_hrs - planned_duration_hrs) AS dc FROM latest WHERE wagon_id IS NOT NULL GROUP BY wagon_id),
g AS (SELECT wagon_id, date_sub('hour', lag(arrival_time) OVER (PARTITION BY wagon_id ORDER BY departure_time, trip_id), departure_time) AS gap FROM latest WHERE wagon_id IS NOT NULL),
iw AS (SELECT wagon_id, sum(gap) AS gs, count(gap) AS gc FROM g WHERE gap IS NOT NULL GROUP BY wagon_id),
mw AS (SELECT wagon_id, count(*) AS ev, sum(downtime_days) AS dt FROM m WHERE wagon_id IS NOT NULL GROUP BY wagon_id)
SELECT w.wagon_id, coalesce(tw.n, 0)::BIGINT AS total_trips, coalesce(CASE WHEN (tw.dc) <> 0 THEN (sign(tw.ds) * ((200 * abs((tw.ds)::HUGEINT) + (tw.dc)) // (2 * (tw.dc)::HUGEINT)))::DOUBLE / 100 END, 0.0) AS avg_delay_hr,
       coalesce(CASE WHEN (iw.gc) <> 0 THEN (sign(iw.gs) * ((200 * abs((iw.gs)::HUGEINT) + (iw.gc)) // (2 * (iw.gc)::HUGEINT)))::DOUBLE / 100 END, 0.0) AS avg_idle_hr, coalesce(mw.ev, 0)::BIGINT AS maintenance_event, coalesce(mw.dt, 0)::BIGINT AS downtime_days
FROM wagons w LEFT JOIN tw ON w.wagon_id = tw.wagon_id LEFT JOIN iw ON w.wagon_id = iw.wagon_id LEFT JOIN mw ON w.wagon_id = mw.wagon_id
