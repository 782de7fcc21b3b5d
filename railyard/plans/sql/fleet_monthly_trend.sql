-- Trips, delayed trips, delay rate and mean delay per calendar month of departure.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1), td AS (SELECT *, actual_duration_hrs - planned_duration_hrs AS delay_hr FROM latest)
SELECT year(departure_time)::INT AS trip_year, month(departure_time)::INT AS trip_month,
       count(*)::BIGINT AS total_trips,
       count(*) FILTER (WHERE delay_hr > 0)::BIGINT AS delayed_trips,
       (((200 * 100 * count(*) FILTER (WHERE delay_hr > 0)::HUGEINT + count(*)) // (2 * count(*)::HUGEINT)))::DOUBLE / 100 AS delay_pct,
       CASE WHEN count(delay_hr) > 0 THEN (sign(sum(delay_hr)) * ((200 * abs(sum(delay_hr))::HUGEINT + count(delay_hr)) // (2 * count(delay_hr)::HUGEINT)))::DOUBLE / 100 END AS avg_delay_hr
FROM td GROUP BY 1, 2
