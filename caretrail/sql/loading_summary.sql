-- loading_summary: follows the shared prelude in current.sql.
, counts AS (
  SELECT 'care_clients' AS t, count(*) FILTER (WHERE client_id IS NOT NULL AND client_name IS NOT NULL) AS v, count(*) AS n FROM care_clients
  UNION ALL SELECT 'workers', count(*) FILTER (WHERE worker_id IS NOT NULL AND worker_name IS NOT NULL), count(*) FROM workers
  UNION ALL SELECT 'funders', count(*) FILTER (WHERE funder_id IS NOT NULL AND funder_name IS NOT NULL), count(*) FROM funders
  UNION ALL SELECT 'funding_allocations', count(*) FILTER (WHERE allocation_id IS NOT NULL AND client_id IS NOT NULL AND funder_id IS NOT NULL AND allocated_amount >= 0), count(*) FROM funding_allocations
  UNION ALL SELECT 'service_visits', count(*) FILTER (WHERE visit_id IS NOT NULL AND client_id IS NOT NULL AND worker_id IS NOT NULL AND sd IS NOT NULL AND scheduled_hours >= 0), count(*) FROM visits_parsed
  UNION ALL SELECT 'claims', count(*) FILTER (WHERE claim_id IS NOT NULL AND visit_id IS NOT NULL AND cd IS NOT NULL AND claim_amount >= 0), count(*) FROM claims_parsed
  UNION ALL SELECT 'reconciliation_exceptions', count(*) FILTER (WHERE exception_id IS NOT NULL AND claim_id IS NOT NULL AND exception_type IS NOT NULL AND dd IS NOT NULL AND exception_amount >= 0), count(*) FROM exceptions_parsed
)
SELECT t AS table_name, v AS valid_rows, NULL::BIGINT AS rejected_rows FROM counts
UNION ALL SELECT t || '_rejected', NULL, n - v FROM counts WHERE n - v > 0
