-- Total downtime per wagon group.
WITH m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance) SELECT wagon_id, sum(downtime_days)::BIGINT AS total_downtime_days FROM m GROUP BY wagon_id
