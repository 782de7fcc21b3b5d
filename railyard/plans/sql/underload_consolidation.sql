-- Trips per route that fuller wagons of the same type would have saved on the same day.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
loads AS (SELECT trip_id, sum(weight_tons) AS load FROM (SELECT DISTINCT consignment_id, trip_id, weight_tons FROM cargo) GROUP BY trip_id),
lt AS (SELECT route_id, departure_time::DATE AS day, upper(regexp_replace(wagon_type, '^\s+|\s+$', '', 'g')) AS kind, trip_id, capacity_tons, load
       FROM latest JOIN loads USING (trip_id) JOIN wagons USING (wagon_id) JOIN (SELECT route_id FROM routes) USING (route_id) WHERE capacity_tons > 0 AND load > 0),
filled AS (SELECT route_id, sum(load) OVER (PARTITION BY route_id, day, kind) AS total,
                  sum(capacity_tons) OVER (PARTITION BY route_id, day, kind ORDER BY capacity_tons DESC, trip_id ROWS UNBOUNDED PRECEDING) - capacity_tons AS room
           FROM lt),
n AS (SELECT route_id, count(*) AS loaded, count(*) FILTER (room < total) AS needed FROM filled GROUP BY route_id)
SELECT route_id, loaded, needed, loaded - needed, ((20000 * (loaded - needed) + loaded) // (2 * loaded)) / 100.0 FROM n
