-- Trips per wagon id over the latest record of each trip; NULL wagon is a group.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1)
SELECT wagon_id, count(*)::BIGINT AS total_trips FROM latest GROUP BY wagon_id
