-- The first alert for every trip that had not arrived when its planned hours were over.
WITH records AS (
  SELECT *, lead(recorded_at) OVER (PARTITION BY trip_id ORDER BY recorded_at) AS followed_by,
    departure_time + to_hours(planned_duration_hrs) AS due_time
  FROM (SELECT DISTINCT * FROM trips)
), open_records AS (
  SELECT *, greatest(due_time, recorded_at) AS alert_time FROM records
  WHERE arrival_time IS NULL AND due_time IS NOT NULL
    AND coalesce(lower(regexp_replace(trip_status, '^\s+|\s+$', '', 'g')), '') <> 'cancelled'
)
SELECT trip_id, wagon_id, route_id, departure_time, due_time, alert_time FROM open_records
WHERE (followed_by IS NULL OR followed_by > alert_time) AND alert_time < (SELECT max(recorded_at) FROM trips)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY alert_time) = 1
