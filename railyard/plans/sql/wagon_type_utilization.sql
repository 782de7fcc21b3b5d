-- Fleet size, trips, trips per wagon and delay rate per wagon type.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
c AS (SELECT wagon_id, count(*) AS n, count(*) FILTER (WHERE actual_duration_hrs - planned_duration_hrs > 0) AS d
      FROM latest WHERE wagon_id IS NOT NULL GROUP BY wagon_id),
g AS (SELECT upper(regexp_replace(w.wagon_type, '^\s+|\s+$', '', 'g')) AS wagon_type,
             count(*)::BIGINT AS wagons, coalesce(sum(c.n), 0)::BIGINT AS total_trips, coalesce(sum(c.d), 0)::BIGINT AS delayed_trips
      FROM wagons w LEFT JOIN c ON w.wagon_id = c.wagon_id GROUP BY 1)
SELECT wagon_type, wagons, total_trips,
       ((200 * total_trips::HUGEINT + wagons) // (2 * wagons::HUGEINT))::DOUBLE / 100 AS avg_trips_per_wagon,
       delayed_trips,
       CASE WHEN total_trips > 0 THEN ((200 * 100 * delayed_trips::HUGEINT + total_trips) // (2 * total_trips::HUGEINT))::DOUBLE / 100 END AS delay_pct
FROM g
