-- Latest maintenance on or before each trip's departure date, and the days since.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date FROM maintenance),
x AS (SELECT t.trip_id, t.wagon_id, t.departure_time, (t.actual_duration_hrs - t.planned_duration_hrs)::INT AS delay_hr,
             max(m.maintenance_date) AS last_maintenance_date
      FROM latest t LEFT JOIN m ON m.wagon_id = t.wagon_id AND m.maintenance_date <= t.departure_time::DATE
      GROUP BY t.trip_id, t.wagon_id, t.departure_time, t.actual_duration_hrs, t.planned_duration_hrs)
SELECT trip_id, wagon_id, departure_time, delay_hr, last_maintenance_date,
       date_diff('day', last_maintenance_date, departure_time::DATE)::INT AS days_since_maintenance
FROM x
