-- Every trip row with validity and the ordered list of failed checks.
WITH t AS (SELECT *, row_number() OVER (PARTITION BY trip_id, wagon_id, route_id, departure_time, arrival_time, planned_duration_hrs, actual_duration_hrs, trip_status, recorded_at) AS copy FROM trips),
r AS (SELECT t.trip_id, t.recorded_at, list_filter([
  CASE WHEN t.wagon_id IS NULL THEN 'null_wagon' END,
  CASE WHEN t.wagon_id IS NOT NULL AND t.wagon_id NOT IN (SELECT wagon_id FROM wagons) THEN 'unknown_wagon' END,
  CASE WHEN t.route_id IS NULL THEN 'null_route' END,
  CASE WHEN t.route_id IS NOT NULL AND t.route_id NOT IN (SELECT route_id FROM routes) THEN 'unknown_route' END,
  CASE WHEN t.arrival_time < t.departure_time THEN 'arrival_before_departure' END,
  CASE WHEN t.copy > 1 THEN 'duplicate' END], lambda x: x IS NOT NULL) AS reasons FROM t)
SELECT trip_id, recorded_at, len(reasons) = 0 AS valid, reasons FROM r
