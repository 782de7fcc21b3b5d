-- For every trip, the lateness its wagon brought along from earlier trips, and the trip that began it.
WITH latest AS (
  SELECT trip_id, unnest(arg_max(struct_pack(wagon_id := wagon_id, departure_time := departure_time, arrival_time := arrival_time,
    delay_hr := actual_duration_hrs - planned_duration_hrs), recorded_at))
  FROM trips GROUP BY trip_id
), changes AS (
  SELECT *, coalesce(60 * lag(delay_hr) OVER w - greatest(date_sub('minute', lag(arrival_time) OVER w, departure_time), 0), 0) AS change
  FROM latest WHERE wagon_id IS NOT NULL AND arrival_time > departure_time AND delay_hr IS NOT NULL
  WINDOW w AS (PARTITION BY wagon_id ORDER BY departure_time, trip_id)
), sums AS (
  SELECT *, sum(change) OVER (PARTITION BY wagon_id ORDER BY departure_time, trip_id) AS s FROM changes
), carried AS (
  SELECT *, CAST(s - min(s) OVER (PARTITION BY wagon_id ORDER BY departure_time, trip_id) AS BIGINT) AS carried_minutes FROM sums
)
SELECT trip_id, wagon_id, delay_hr, carried_minutes,
  CASE WHEN carried_minutes > 0 THEN last_value(CASE WHEN carried_minutes = 0 THEN trip_id END IGNORE NULLS) OVER (
    PARTITION BY wagon_id ORDER BY departure_time, trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS origin_trip_id
FROM carried
