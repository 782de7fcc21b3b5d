-- The same, from pairing every trip with every event of the wagon.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1), m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance) SELECT m.wagon_id, count(*) FILTER (WHERE t.actual_duration_hrs - t.planned_duration_hrs > 0)::BIGINT AS delayed_trips, count(t.trip_id)::BIGINT AS total_trips FROM m JOIN latest t ON m.wagon_id = t.wagon_id GROUP BY m.wagon_id
