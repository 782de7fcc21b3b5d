-- Trips seen open whose load exceeds their wagon's capacity, or whose capacity is unknown.
WITH r AS (SELECT *, arrival_time IS NULL AND coalesce(lower(regexp_replace(trip_status, '^\s+|\s+$', '', 'g')) <> 'cancelled', true) AS is_open FROM trips),
seen AS (SELECT trip_id, bool_or(is_open) AS was_open FROM r GROUP BY trip_id),
latest AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
loads AS (SELECT trip_id, sum(weight_tons) AS load FROM (SELECT DISTINCT consignment_id, trip_id, weight_tons FROM cargo) GROUP BY trip_id)
SELECT trip_id, latest.wagon_id, capacity_tons, load, load - capacity_tons, is_open
FROM latest JOIN seen USING (trip_id) JOIN loads USING (trip_id) LEFT JOIN wagons ON latest.wagon_id = wagons.wagon_id
WHERE was_open AND load IS NOT NULL AND (capacity_tons IS NULL OR load > capacity_tons)
