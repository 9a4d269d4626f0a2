-- filter_options: follows the shared prelude in current.sql.
, d AS (
  SELECT c.claim_id, k.city, k.service_program, f.funder_name, v.service_date
  FROM cur_claims c LEFT JOIN cur_visits v ON c.visit_id = v.visit_id
  LEFT JOIN cur_clients k ON c.client_id = k.client_id LEFT JOIN cur_funders f ON c.funder_id = f.funder_id),
vals AS (SELECT DISTINCT 'city' AS option, city AS value FROM d WHERE city IS NOT NULL
         UNION SELECT DISTINCT 'service_program', service_program FROM d WHERE service_program IS NOT NULL
         UNION SELECT DISTINCT 'funder_name', funder_name FROM d WHERE funder_name IS NOT NULL),
ranked AS (SELECT option, value, row_number() OVER (PARTITION BY option ORDER BY value)::INTEGER AS position FROM vals)
SELECT option, value, position, position <= CASE WHEN option = 'city' THEN 5 ELSE 3 END AS is_default FROM ranked
UNION ALL SELECT 'service_date_min', strftime(min(service_date), '%Y-%m-%d'), 1, true FROM d HAVING min(service_date) IS NOT NULL
UNION ALL SELECT 'service_date_max', strftime(max(service_date), '%Y-%m-%d'), 1, true FROM d HAVING max(service_date) IS NOT NULL
