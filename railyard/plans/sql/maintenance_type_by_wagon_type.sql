-- Events and downtime per wagon type and maintenance type.
WITH m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance) SELECT upper(regexp_replace(w.wagon_type, '^\s+|\s+$', '', 'g')) AS wagon_type, upper(left(regexp_replace(m.maintenance_type, '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(m.maintenance_type, '^\s+|\s+$', '', 'g'), 2)) AS maintenance_type, count(*)::BIGINT AS events, sum(m.downtime_days)::BIGINT AS downtime_days, CASE WHEN (count(m.downtime_days)) <> 0 THEN (sign(sum(m.downtime_days)) * ((200 * abs((sum(m.downtime_days))::HUGEINT) + (count(m.downtime_days))) // (2 * (count(m.downtime_days))::HUGEINT)))::DOUBLE / 100 END AS avg_downtime FROM m JOIN wagons w ON m.wagon_id = w.wagon_id GROUP BY 1, 2
