-- Events, downtime and wagons per month and maintenance type.
WITH m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance) SELECT year(maintenance_date)::INT AS year, month(maintenance_date)::INT AS month, upper(left(regexp_replace(maintenance_type, '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(maintenance_type, '^\s+|\s+$', '', 'g'), 2)) AS maintenance_type, count(*)::BIGINT AS events, sum(downtime_days)::BIGINT AS downtime_days, count(DISTINCT wagon_id)::BIGINT AS wagons FROM m GROUP BY 1, 2, 3
