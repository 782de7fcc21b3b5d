-- High-risk wagons ordered by how long since their last preventive maintenance, as of the newest maintenance date.
WITH m AS (SELECT DISTINCT maintenance_id, wagon_id, maintenance_date, maintenance_type, downtime_days FROM maintenance),
k AS (SELECT *, upper(left(regexp_replace(maintenance_type, '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(maintenance_type, '^\s+|\s+$', '', 'g'), 2)) AS kind FROM m),
d AS (SELECT wagon_id, sum(downtime_days)::HUGEINT AS total FROM m GROUP BY wagon_id),
a AS (SELECT sum(total) AS s, count(total) AS n FROM d),
risky AS (SELECT wagon_id, total FROM d, a WHERE wagon_id IS NOT NULL AND total * n * 10 > 15 * s),
p AS (SELECT wagon_id,
             count(*) FILTER (WHERE kind = 'Preventive') AS preventive_events,
             count(*) FILTER (WHERE kind = 'Corrective') AS corrective_events,
             max(maintenance_date) FILTER (WHERE kind = 'Preventive') AS last_preventive_date,
             max(maintenance_date) AS last_maintenance_date
      FROM k GROUP BY wagon_id),
today AS (SELECT max(maintenance_date) AS as_of FROM m),
j AS (SELECT r.wagon_id, r.total, p.preventive_events, p.corrective_events, p.last_preventive_date, p.last_maintenance_date,
             date_diff('day', p.last_preventive_date, today.as_of) AS days_since
      FROM risky r JOIN p ON r.wagon_id = p.wagon_id, today)
SELECT row_number() OVER (ORDER BY days_since DESC NULLS FIRST, total DESC NULLS LAST, wagon_id)::BIGINT AS priority,
       wagon_id, total::BIGINT AS total_downtime, preventive_events::BIGINT AS preventive_events,
       corrective_events::BIGINT AS corrective_events, last_preventive_date, days_since::INT AS days_since_preventive,
       last_maintenance_date
FROM j
