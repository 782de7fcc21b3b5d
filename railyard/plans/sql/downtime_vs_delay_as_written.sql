-- Downtime bands from pairing every trip with every event.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1), m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance), x AS (SELECT m.wagon_id, sum(m.downtime_days) AS total, avg(t.actual_duration_hrs - t.planned_duration_hrs) AS dm FROM m JOIN latest t ON m.wagon_id = t.wagon_id GROUP BY m.wagon_id) SELECT CASE WHEN total > 20 THEN 'high downtime' WHEN total BETWEEN 10 AND 20 THEN 'medium downtime' ELSE 'low downtime' END AS downtime_category, round(avg(dm), 2) AS avg_delay FROM x GROUP BY 1
