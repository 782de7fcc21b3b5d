-- The share of wagons free of corrective work so many days after a maintenance event, by its type.
WITH events AS (
  SELECT DISTINCT maintenance_id, wagon_id, maintenance_date,
    upper(left(trim(maintenance_type), 1)) || lower(substr(trim(maintenance_type), 2)) AS maintenance_type
  FROM maintenance WHERE wagon_id IS NOT NULL
), waits AS (
  SELECT e.maintenance_type, e.maintenance_date,
    (SELECT min(n.maintenance_date) FROM events n WHERE n.wagon_id = e.wagon_id AND n.maintenance_date > e.maintenance_date) AS next_date, e.wagon_id
  FROM events e
), ended AS (
  SELECT maintenance_type, coalesce(next_date, (SELECT max(maintenance_date) FROM maintenance)) - maintenance_date AS days,
    EXISTS (SELECT 1 FROM events n WHERE n.wagon_id = w.wagon_id AND n.maintenance_date = w.next_date AND n.maintenance_type = 'Corrective') AS fails
  FROM waits w
), lengths AS (
  SELECT maintenance_type, days, count(*) AS n, count(*) FILTER (fails) AS failures FROM ended GROUP BY ALL
), at_risk AS (
  SELECT *, sum(n) OVER (PARTITION BY maintenance_type ORDER BY days DESC) AS at_risk FROM lengths
)
SELECT maintenance_type, days::INT AS days, at_risk::BIGINT AS at_risk, failures,
  100 * product(1 - failures / at_risk) OVER (PARTITION BY maintenance_type ORDER BY days) AS free_pct
FROM at_risk WHERE failures > 0
