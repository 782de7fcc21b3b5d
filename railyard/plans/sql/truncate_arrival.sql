-- Every trip row with arrival_time cut to its calendar date.
SELECT trip_id, wagon_id, route_id, departure_time, arrival_time::DATE AS arrival_time, planned_duration_hrs, actual_duration_hrs, trip_status, recorded_at FROM trips
