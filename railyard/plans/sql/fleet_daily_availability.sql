-- Per day and wagon type: wagons in the fleet, running, in maintenance and idle.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
w AS (SELECT wagon_id, upper(regexp_replace(wagon_type, '^\s+|\s+$', '', 'g')) AS wagon_type, commissioning_date FROM wagons),
t AS (SELECT wagon_id, departure_time::DATE AS s, arrival_time::DATE AS e FROM latest JOIN w USING (wagon_id) WHERE arrival_time > departure_time),
days AS (SELECT unnest(generate_series((SELECT min(s) FROM t), (SELECT max(s) FROM t), INTERVAL 1 DAY))::DATE AS day),
run AS (SELECT DISTINCT wagon_id, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS day, true AS r FROM t),
fix AS (SELECT DISTINCT wagon_id, unnest(generate_series(maintenance_date, maintenance_date + downtime_days - 1, INTERVAL 1 DAY))::DATE AS day, true AS f
        FROM maintenance WHERE downtime_days > 0),
state AS (SELECT day, wagon_type, commissioning_date IS NULL OR commissioning_date <= day AS here, coalesce(r, false) AS r, coalesce(f, false) AS f
          FROM w CROSS JOIN days LEFT JOIN run USING (wagon_id, day) LEFT JOIN fix USING (wagon_id, day))
SELECT day, wagon_type, count(*) FILTER (here) AS fleet, count(*) FILTER (here AND r) AS running,
       count(*) FILTER (here AND f AND NOT r) AS in_maintenance, count(*) FILTER (here AND NOT r AND NOT f) AS idle
FROM state GROUP BY day, wagon_type
