-- Every record of every trip with the time it was valid and the columns it changed.
WITH r AS (SELECT DISTINCT * FROM trips),
p AS (SELECT *, lead(recorded_at) OVER o AS valid_to, lag(recorded_at) OVER o AS p_at, lag(wagon_id) OVER o AS p_wagon, lag(route_id) OVER o AS p_route,
             lag(departure_time) OVER o AS p_dep, lag(arrival_time) OVER o AS p_arr, lag(planned_duration_hrs) OVER o AS p_plan,
             lag(actual_duration_hrs) OVER o AS p_act, lag(trip_status) OVER o AS p_status
      FROM r WINDOW o AS (PARTITION BY trip_id ORDER BY recorded_at))
SELECT trip_id, wagon_id, route_id, departure_time, arrival_time, planned_duration_hrs, actual_duration_hrs, trip_status, recorded_at,
       valid_to, valid_to IS NULL AS is_current,
       CASE WHEN p_at IS NULL THEN [] ELSE list_filter([
         CASE WHEN wagon_id IS DISTINCT FROM p_wagon THEN 'wagon_id' END, CASE WHEN route_id IS DISTINCT FROM p_route THEN 'route_id' END,
         CASE WHEN departure_time IS DISTINCT FROM p_dep THEN 'departure_time' END, CASE WHEN arrival_time IS DISTINCT FROM p_arr THEN 'arrival_time' END,
         CASE WHEN planned_duration_hrs IS DISTINCT FROM p_plan THEN 'planned_duration_hrs' END,
         CASE WHEN actual_duration_hrs IS DISTINCT FROM p_act THEN 'actual_duration_hrs' END,
         CASE WHEN trip_status IS DISTINCT FROM p_status THEN 'trip_status' END], lambda c: c IS NOT NULL) END AS changed_columns
FROM p
