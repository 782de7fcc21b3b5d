-- Every trip row with the status flag, departure date parts and signed delay.
SELECT *, CASE WHEN trip_status = 'Delayed' THEN 'Yes' ELSE 'No' END AS is_delayed, year(departure_time)::INT AS trip_year, month(departure_time)::INT AS trip_month, day(departure_time)::INT AS trip_day, (actual_duration_hrs - planned_duration_hrs)::INT AS delay_hr FROM trips
