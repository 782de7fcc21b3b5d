-- Records, records written more than 1 and 7 days late, and the largest lateness per departure month.
WITH t AS (SELECT year(departure_time)::INT AS trip_year, month(departure_time)::INT AS trip_month,
                  (epoch_us(recorded_at - coalesce(arrival_time, departure_time)) / 60000000)::BIGINT AS late_raw,
                  epoch_us(recorded_at - coalesce(arrival_time, departure_time)) AS us FROM trips),
l AS (SELECT trip_year, trip_month, (CASE WHEN us >= 0 THEN us // 60000000 ELSE -((-us) // 60000000) END)::BIGINT AS late FROM t)
SELECT trip_year, trip_month, count(*)::BIGINT AS records, count(*) FILTER (WHERE late > 1440)::BIGINT AS late_1d,
       count(*) FILTER (WHERE late > 10080)::BIGINT AS late_7d, max(late)::BIGINT AS max_lateness_minutes
FROM l GROUP BY 1, 2
