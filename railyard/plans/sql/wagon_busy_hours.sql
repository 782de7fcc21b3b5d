-- Per registered wagon: run hours and the share of its observed span spent moving.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
c AS (SELECT wagon_id, count(*)::BIGINT AS trips, sum(actual_duration_hrs)::BIGINT AS run_hours,
             min(departure_time) AS first_departure, max(arrival_time) AS last_arrival
      FROM latest WHERE wagon_id IS NOT NULL GROUP BY wagon_id),
j AS (SELECT w.wagon_id, coalesce(c.trips, 0)::BIGINT AS trips, coalesce(c.run_hours, 0)::BIGINT AS run_hours,
             c.first_departure, c.last_arrival, epoch_us(c.last_arrival - c.first_departure)::HUGEINT AS span
      FROM wagons w LEFT JOIN c ON w.wagon_id = c.wagon_id)
SELECT wagon_id, trips, run_hours, first_departure, last_arrival,
       CASE WHEN span > 0 THEN ((200 * 360000000000 * run_hours::HUGEINT + span) // (2 * span))::DOUBLE / 100 END AS busy_pct
FROM j
