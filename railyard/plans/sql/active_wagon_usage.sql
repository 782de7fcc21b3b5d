-- Every active wagon with its trip count, 0 when unused.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
c AS (SELECT wagon_id, count(*)::BIGINT AS n FROM latest GROUP BY wagon_id)
SELECT w.wagon_id, w.status, coalesce(c.n, 0)::BIGINT AS total_trips
FROM wagons w LEFT JOIN c ON w.wagon_id = c.wagon_id
WHERE lower(regexp_replace(w.status, '^\s+|\s+$', '', 'g')) = 'active'
