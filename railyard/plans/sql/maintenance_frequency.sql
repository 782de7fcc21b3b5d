-- Events per wagon group.
WITH m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance) SELECT wagon_id, count(*)::BIGINT AS maintenance_count FROM m GROUP BY wagon_id
