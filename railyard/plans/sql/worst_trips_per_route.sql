-- The three most delayed trips of every known route, ties broken by trip_id.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1), td AS (SELECT *, actual_duration_hrs - planned_duration_hrs AS delay_hr FROM latest),
k AS (SELECT t.route_id, t.trip_id, t.wagon_id, t.departure_time, t.delay_hr,
             row_number() OVER (PARTITION BY t.route_id ORDER BY t.delay_hr DESC, t.trip_id) AS position
      FROM td t WHERE t.delay_hr IS NOT NULL AND t.route_id IN (SELECT route_id FROM routes))
SELECT route_id, position::INT AS position, trip_id, wagon_id, departure_time, delay_hr::INT AS delay_hr
FROM k WHERE position <= 3
