-- Delays in the 90 days before maintenance and after it, per maintenance type.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
t AS (SELECT wagon_id, departure_time::DATE AS day, actual_duration_hrs - planned_duration_hrs AS delay FROM latest WHERE actual_duration_hrs - planned_duration_hrs IS NOT NULL),
m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date AS s, maintenance_date + coalesce(downtime_days, 0) AS e,
             regexp_replace(maintenance_type, '^\s+|\s+$', '', 'g') AS kind FROM maintenance),
p AS (SELECT maintenance_id, upper(left(kind, 1)) || lower(substr(kind, 2)) AS kind, delay, day BETWEEN s - 90 AND s - 1 AS b, day BETWEEN e AND e + 89 AS a
      FROM m JOIN t USING (wagon_id)),
ev AS (SELECT maintenance_id, kind, count(*) FILTER (b) AS nb, count(*) FILTER (a) AS na, sum(delay) FILTER (b) AS sb, sum(delay) FILTER (a) AS sa,
              count(*) FILTER (b AND delay > 0) AS db, count(*) FILTER (a AND delay > 0) AS da FROM p GROUP BY ALL HAVING nb > 0 AND na > 0),
k AS (SELECT kind, count(*) AS events, sum(nb) AS nb, sum(na) AS na, sum(sb) AS sb, sum(sa) AS sa, sum(db) AS db, sum(da) AS da FROM ev GROUP BY kind)
SELECT kind, events, sign(sb) * ((200 * abs(sb) + nb) // (2 * nb)) / 100.0, sign(sa) * ((200 * abs(sa) + na) // (2 * na)) / 100.0,
       ((20000 * db + nb) // (2 * nb)) / 100.0, ((20000 * da + na) // (2 * na)) / 100.0 FROM k
