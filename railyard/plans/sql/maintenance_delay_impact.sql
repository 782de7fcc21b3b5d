-- Delayed and total trips of wagons with both trips and events.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance),
tw AS (SELECT wagon_id, count(*) AS n, count(*) FILTER (WHERE actual_duration_hrs - planned_duration_hrs > 0) AS d,
              sum(actual_duration_hrs - planned_duration_hrs) AS ds, count(actual_duration_hrs - planned_duration_hrs) AS dc
       FROM latest WHERE wagon_id IS NOT NULL GROUP BY wagon_id),
mw AS (SELECT wagon_id, count(*) AS ev, sum(downtime_days) AS dt FROM m WHERE wagon_id IS NOT NULL GROUP BY wagon_id) SELECT tw.wagon_id, d::BIGINT AS delayed_trips, n::BIGINT AS total_trips FROM tw JOIN mw ON tw.wagon_id = mw.wagon_id
