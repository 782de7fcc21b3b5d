-- Consignments, trips and tonnage per commodity.
WITH c AS (SELECT DISTINCT consignment_id, trip_id, cargo_type, weight_tons FROM cargo) SELECT array_to_string(list_transform(string_split(lower(regexp_replace(cargo_type, '^\s+|\s+$', '', 'g')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS cargo_type, count(*)::BIGINT AS consignments, count(DISTINCT trip_id)::BIGINT AS trips, sum(weight_tons)::DECIMAL(22,2) AS total_tons, CASE WHEN (count(weight_tons) * 100) <> 0 THEN (sign((sum(weight_tons) * 100)::HUGEINT) * ((200 * abs(((sum(weight_tons) * 100)::HUGEINT)::HUGEINT) + (count(weight_tons) * 100)) // (2 * (count(weight_tons) * 100)::HUGEINT)))::DOUBLE / 100 END AS avg_tons FROM c GROUP BY 1
