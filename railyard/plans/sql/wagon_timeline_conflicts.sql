-- Trips that share time with another trip, or with maintenance, of the same wagon.
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1),
t AS (SELECT wagon_id, trip_id, departure_time AS s, arrival_time AS e FROM latest WHERE arrival_time > departure_time),
m AS (SELECT DISTINCT wagon_id, maintenance_id, maintenance_date::TIMESTAMP AS s, maintenance_date::TIMESTAMP + to_hours(24 * downtime_days) AS e
      FROM maintenance WHERE downtime_days > 0),
found AS (SELECT a.wagon_id, a.trip_id, 'trip' AS conflict, b.trip_id::VARCHAR AS other_id, greatest(a.s, b.s) AS s, least(a.e, b.e) AS e
          FROM t a JOIN t b ON a.wagon_id = b.wagon_id AND a.trip_id < b.trip_id
          UNION ALL
          SELECT t.wagon_id, trip_id, 'maintenance', maintenance_id, greatest(t.s, m.s), least(t.e, m.e) FROM t JOIN m ON t.wagon_id = m.wagon_id)
SELECT wagon_id, trip_id, conflict, other_id, s AS overlap_start, epoch_us(e - s) // 60000000 AS overlap_minutes FROM found WHERE s < e
