-- Report idle-time section: mean and longest whole-hour idle gap per wagon group.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1), g AS (SELECT wagon_id, date_sub('hour', lag(arrival_time) OVER (PARTITION BY wagon_id ORDER BY departure_time, trip_id), departure_time) AS gap FROM latest)
SELECT wagon_id,
       (sign(sum(gap)) * ((200 * abs(sum(gap))::HUGEINT + count(gap)) // (2 * count(gap)::HUGEINT)))::DOUBLE / 100 AS avg_idle_hr,
       max(gap)::BIGINT AS max_idle_hr
FROM g WHERE gap IS NOT NULL GROUP BY wagon_id
