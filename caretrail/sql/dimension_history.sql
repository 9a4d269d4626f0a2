-- dimension_history: follows the shared prelude in current.sql.
, clients AS (
  SELECT DISTINCT client_id, extracted_at, client_name, city, service_program,
         CASE WHEN regexp_full_match(intake_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(intake_date, '%Y-%m-%d')::DATE END AS intake_date,
         coalesce(active_flag, true) AS active_flag
  FROM care_clients WHERE client_id IS NOT NULL AND client_name IS NOT NULL
),
staff AS (
  SELECT DISTINCT worker_id, extracted_at, worker_name, worker_type, home_city, weekly_capacity_hours,
         CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(hire_date, '%Y-%m-%d')::DATE END AS hire_date,
         coalesce(active_flag, true) AS active_flag
  FROM workers WHERE worker_id IS NOT NULL AND worker_name IS NOT NULL
),
payers AS (
  SELECT DISTINCT funder_id, extracted_at, funder_name, funding_type, claim_limit, documentation_sla_days
  FROM funders WHERE funder_id IS NOT NULL AND funder_name IS NOT NULL
),
steps AS (
  SELECT 'dim_client' AS dimension, client_id AS member_id, extracted_at, row_number() OVER w AS n,
         list_filter([CASE WHEN client_name IS DISTINCT FROM lag(client_name) OVER w THEN 'client_name' END,
                      CASE WHEN city IS DISTINCT FROM lag(city) OVER w THEN 'city' END,
                      CASE WHEN service_program IS DISTINCT FROM lag(service_program) OVER w THEN 'service_program' END,
                      CASE WHEN intake_date IS DISTINCT FROM lag(intake_date) OVER w THEN 'intake_date' END,
                      CASE WHEN active_flag IS DISTINCT FROM lag(active_flag) OVER w THEN 'active_flag' END],
                     lambda x: x IS NOT NULL) AS changed
  FROM clients WINDOW w AS (PARTITION BY client_id ORDER BY extracted_at)
  UNION ALL
  SELECT 'dim_worker', worker_id, extracted_at, row_number() OVER w,
         list_filter([CASE WHEN worker_name IS DISTINCT FROM lag(worker_name) OVER w THEN 'worker_name' END,
                      CASE WHEN worker_type IS DISTINCT FROM lag(worker_type) OVER w THEN 'worker_type' END,
                      CASE WHEN home_city IS DISTINCT FROM lag(home_city) OVER w THEN 'home_city' END,
                      CASE WHEN weekly_capacity_hours IS DISTINCT FROM lag(weekly_capacity_hours) OVER w THEN 'weekly_capacity_hours' END,
                      CASE WHEN hire_date IS DISTINCT FROM lag(hire_date) OVER w THEN 'hire_date' END,
                      CASE WHEN active_flag IS DISTINCT FROM lag(active_flag) OVER w THEN 'active_flag' END],
                     lambda x: x IS NOT NULL)
  FROM staff WINDOW w AS (PARTITION BY worker_id ORDER BY extracted_at)
  UNION ALL
  SELECT 'dim_funder', funder_id, extracted_at, row_number() OVER w,
         list_filter([CASE WHEN funder_name IS DISTINCT FROM lag(funder_name) OVER w THEN 'funder_name' END,
                      CASE WHEN funding_type IS DISTINCT FROM lag(funding_type) OVER w THEN 'funding_type' END,
                      CASE WHEN claim_limit IS DISTINCT FROM lag(claim_limit) OVER w THEN 'claim_limit' END,
                      CASE WHEN documentation_sla_days IS DISTINCT FROM lag(documentation_sla_days) OVER w THEN 'documentation_sla_days' END],
                     lambda x: x IS NOT NULL)
  FROM payers WINDOW w AS (PARTITION BY funder_id ORDER BY extracted_at)
)
SELECT dimension, member_id, row_number() OVER w AS version, extracted_at AS valid_from,
       lead(extracted_at) OVER w AS valid_to, lead(extracted_at) OVER w IS NULL AS is_current,
       CASE WHEN n = 1 THEN [] ELSE changed END AS changed_columns
FROM steps WHERE n = 1 OR len(changed) > 0
WINDOW w AS (PARTITION BY dimension, member_id ORDER BY extracted_at)
