-- Wagons, maintained wagons, events and downtime per wagon age.
WITH m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance), pw AS (SELECT wagon_id, count(*) AS ev, sum(downtime_days) AS dt FROM m WHERE wagon_id IS NOT NULL GROUP BY wagon_id), j AS (SELECT w.wagon_age_years, pw.ev, pw.dt FROM wagons w LEFT JOIN pw ON w.wagon_id = pw.wagon_id) SELECT wagon_age_years, count(*)::BIGINT AS wagons, count(ev)::BIGINT AS maintained_wagons, coalesce(sum(ev), 0)::BIGINT AS events, coalesce(sum(dt), 0)::BIGINT AS downtime_days, CASE WHEN (count(*)) <> 0 THEN (sign(coalesce(sum(dt), 0)) * ((200 * abs((coalesce(sum(dt), 0))::HUGEINT) + (count(*))) // (2 * (count(*))::HUGEINT)))::DOUBLE / 100 END AS avg_downtime_per_wagon FROM j GROUP BY wagon_age_years
