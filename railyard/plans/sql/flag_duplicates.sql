-- Cargo rows with every repeated copy but one flagged.
SELECT consignment_id, trip_id, cargo_type, weight_tons, row_number() OVER (PARTITION BY consignment_id, trip_id, cargo_type, weight_tons) > 1 AS is_duplicate FROM cargo
