-- Overloaded loaded trips and tons above capacity per known route and departure month.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
c AS (SELECT DISTINCT consignment_id, trip_id, weight_tons FROM cargo),
loads AS (SELECT trip_id, sum(weight_tons) AS load FROM c GROUP BY trip_id),
lt AS (SELECT t.trip_id, t.route_id, t.departure_time, w.capacity_tons, l.load,
              coalesce(w.capacity_tons > 0 AND 100 * l.load > 100 * w.capacity_tons, false) AS hit
       FROM latest t JOIN loads l ON t.trip_id = l.trip_id JOIN wagons w ON t.wagon_id = w.wagon_id)
SELECT lt.route_id, year(departure_time)::INT AS trip_year, month(departure_time)::INT AS trip_month,
       count(*)::BIGINT AS loaded_trips, count_if(hit)::BIGINT AS overloaded_trips,
       coalesce(sum(CASE WHEN hit THEN load - capacity_tons END), 0)::DECIMAL(22,2) AS excess_tons
FROM lt WHERE lt.route_id IN (SELECT route_id FROM routes)
GROUP BY 1, 2, 3
