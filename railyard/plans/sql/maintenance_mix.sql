-- Count and share of each maintenance type.
WITH m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance), g AS (SELECT upper(left(regexp_replace(maintenance_type, '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(maintenance_type, '^\s+|\s+$', '', 'g'), 2)) AS maintenance_type, count(*) AS n FROM m GROUP BY 1) SELECT maintenance_type, n::BIGINT AS maintenance_count, CASE WHEN ((SELECT sum(n) FROM g)) <> 0 THEN (sign(100 * n) * ((200 * abs((100 * n)::HUGEINT) + ((SELECT sum(n) FROM g))) // (2 * ((SELECT sum(n) FROM g))::HUGEINT)))::DOUBLE / 100 END AS percentage FROM g
