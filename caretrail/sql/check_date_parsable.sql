-- check_date_parsable: follows the shared prelude in current.sql.
, d AS (
  SELECT 'care_clients' AS table_name, 'intake_date' AS column_name, count(*) FILTER (WHERE intake_date IS NOT NULL AND NOT coalesce(regexp_full_match(intake_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(intake_date, '%Y-%m-%d') IS NOT NULL, false)) AS violations FROM care_clients
  UNION ALL SELECT 'workers', 'hire_date', count(*) FILTER (WHERE hire_date IS NOT NULL AND NOT coalesce(regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(hire_date, '%Y-%m-%d') IS NOT NULL, false)) FROM workers
  UNION ALL SELECT 'funding_allocations', 'allocation_start_date', count(*) FILTER (WHERE allocation_start_date IS NOT NULL AND NOT coalesce(regexp_full_match(allocation_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(allocation_start_date, '%Y-%m-%d') IS NOT NULL, false)) FROM funding_allocations
  UNION ALL SELECT 'funding_allocations', 'allocation_end_date', count(*) FILTER (WHERE allocation_end_date IS NOT NULL AND NOT coalesce(regexp_full_match(allocation_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(allocation_end_date, '%Y-%m-%d') IS NOT NULL, false)) FROM funding_allocations
  UNION ALL SELECT 'service_visits', 'service_date', count(*) FILTER (WHERE service_date IS NOT NULL AND NOT coalesce(regexp_full_match(service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(service_date, '%Y-%m-%d') IS NOT NULL, false)) FROM service_visits
  UNION ALL SELECT 'claims', 'claim_date', count(*) FILTER (WHERE claim_date IS NOT NULL AND NOT coalesce(regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(claim_date, '%Y-%m-%d') IS NOT NULL, false)) FROM claims
  UNION ALL SELECT 'reconciliation_exceptions', 'detected_date', count(*) FILTER (WHERE detected_date IS NOT NULL AND NOT coalesce(regexp_full_match(detected_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(detected_date, '%Y-%m-%d') IS NOT NULL, false)) FROM reconciliation_exceptions
)
SELECT table_name, column_name, CASE WHEN violations > 0 THEN 'WARN' ELSE 'PASS' END AS status, violations FROM d
