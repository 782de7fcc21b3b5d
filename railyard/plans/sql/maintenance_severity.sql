-- Mean and longest downtime per event per wagon group.
WITH m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance) SELECT wagon_id, CASE WHEN (count(downtime_days)) <> 0 THEN (sign(sum(downtime_days)) * ((200 * abs((sum(downtime_days))::HUGEINT) + (count(downtime_days))) // (2 * (count(downtime_days))::HUGEINT)))::DOUBLE / 100 END AS avg_downtime_per_event, max(downtime_days)::INT AS max_single_downtime FROM m GROUP BY wagon_id
