-- High, medium or low utilization by trip count against the mean count (inclusive bounds).
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
c AS (SELECT wagon_id, count(*)::BIGINT AS total_trips FROM latest GROUP BY wagon_id),
a AS (SELECT sum(total_trips)::HUGEINT AS s, count(*)::HUGEINT AS n FROM c)
SELECT wagon_id, total_trips,
       CASE WHEN total_trips * a.n * 10 >= 12 * a.s THEN 'high utilization'
            WHEN total_trips * a.n * 10 <= 8 * a.s THEN 'low utilization'
            ELSE 'medium utilization' END AS utilization_category
FROM c, a
