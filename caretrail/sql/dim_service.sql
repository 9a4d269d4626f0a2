-- dim_service: follows the shared prelude in current.sql.
SELECT DISTINCT service_type AS service_code, service_type AS service_name
FROM visits_parsed
WHERE visit_id IS NOT NULL AND client_id IS NOT NULL AND worker_id IS NOT NULL AND sd IS NOT NULL
  AND scheduled_hours >= 0 AND service_type IS NOT NULL
