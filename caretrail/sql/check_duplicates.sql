-- check_duplicates: follows the shared prelude in current.sql.
SELECT table_name, column_name, CASE WHEN violations > 0 THEN 'FAIL' ELSE 'PASS' END AS status, violations FROM (
  SELECT 'care_clients' AS table_name, 'client_id' AS column_name, count(*) - count(DISTINCT client_id) - (count(*) FILTER (WHERE client_id IS NULL) > 0)::INT AS violations FROM care_clients
  UNION ALL SELECT 'workers', 'worker_id', count(*) - count(DISTINCT worker_id) - (count(*) FILTER (WHERE worker_id IS NULL) > 0)::INT FROM workers
  UNION ALL SELECT 'funders', 'funder_id', count(*) - count(DISTINCT funder_id) - (count(*) FILTER (WHERE funder_id IS NULL) > 0)::INT FROM funders
  UNION ALL SELECT 'funding_allocations', 'client_id', count(*) - count(DISTINCT client_id) - (count(*) FILTER (WHERE client_id IS NULL) > 0)::INT FROM funding_allocations
  UNION ALL SELECT 'service_visits', 'visit_id', count(*) - count(DISTINCT visit_id) - (count(*) FILTER (WHERE visit_id IS NULL) > 0)::INT FROM service_visits
  UNION ALL SELECT 'claims', 'visit_id', count(*) - count(DISTINCT visit_id) - (count(*) FILTER (WHERE visit_id IS NULL) > 0)::INT FROM claims
  UNION ALL SELECT 'reconciliation_exceptions', 'claim_id', count(*) - count(DISTINCT claim_id) - (count(*) FILTER (WHERE claim_id IS NULL) > 0)::INT FROM reconciliation_exceptions
)
