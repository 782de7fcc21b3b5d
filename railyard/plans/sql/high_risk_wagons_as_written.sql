-- The high-risk list from pairing every trip with every event.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1), m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance), a AS (SELECT w.wagon_id, count(t.trip_id)::BIGINT AS total_trips, count(*) FILTER (WHERE t.actual_duration_hrs - t.planned_duration_hrs > 0)::BIGINT AS delay_trips, sum(m.downtime_days)::BIGINT AS downtime_days, CASE WHEN (count(t.actual_duration_hrs - t.planned_duration_hrs)) <> 0 THEN (sign(sum(t.actual_duration_hrs - t.planned_duration_hrs)) * ((200 * abs((sum(t.actual_duration_hrs - t.planned_duration_hrs))::HUGEINT) + (count(t.actual_duration_hrs - t.planned_duration_hrs))) // (2 * (count(t.actual_duration_hrs - t.planned_duration_hrs))::HUGEINT)))::DOUBLE / 100 END AS avg_delay FROM wagons w LEFT JOIN latest t ON w.wagon_id = t.wagon_id LEFT JOIN m ON w.wagon_id = m.wagon_id GROUP BY w.wagon_id) SELECT * FROM a WHERE delay_trips > 10 AND downtime_days > 15
