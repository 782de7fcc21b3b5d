-- Latest trip records, enriched, with fractional idle hours before each trip.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1)
SELECT *, CASE WHEN trip_status = 'Delayed' THEN 'Yes' ELSE 'No' END AS is_delayed,
       year(departure_time)::INT AS trip_year, month(departure_time)::INT AS trip_month, day(departure_time)::INT AS trip_day,
       (actual_duration_hrs - planned_duration_hrs)::INT AS delay_hr,
       CASE WHEN wagon_id IS NOT NULL THEN
         epoch_us(departure_time - lag(arrival_time) OVER (PARTITION BY wagon_id ORDER BY departure_time, trip_id))::DOUBLE / 3600000000.0
       END AS idle_hours
FROM latest
