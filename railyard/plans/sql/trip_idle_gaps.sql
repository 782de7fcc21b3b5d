-- Fractional idle hours before every trip, from the same wagon's previous arrival.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1)
SELECT *,
       CASE WHEN wagon_id IS NOT NULL THEN
         epoch_us(departure_time - lag(arrival_time) OVER (PARTITION BY wagon_id ORDER BY departure_time, trip_id))::DOUBLE / 3600000000.0
       END AS idle_hours
FROM latest
