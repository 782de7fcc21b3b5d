-- Total cargo weight per trip, each consignment once.
WITH c AS (SELECT DISTINCT consignment_id, trip_id, cargo_type, weight_tons FROM cargo) SELECT trip_id, sum(weight_tons)::DECIMAL(22,2) AS total_load_tons FROM c GROUP BY trip_id
