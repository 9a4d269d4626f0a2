-- check_non_negative: follows the shared prelude in current.sql.
, n AS (
  SELECT 'workers' AS table_name, 'weekly_capacity_hours' AS column_name, count(*) FILTER (WHERE weekly_capacity_hours < 0) AS violations FROM workers
  UNION ALL SELECT 'funding_allocations', 'allocated_amount', count(*) FILTER (WHERE allocated_amount < 0) FROM funding_allocations
  UNION ALL SELECT 'funding_allocations', 'approved_hours', count(*) FILTER (WHERE approved_hours < 0) FROM funding_allocations
  UNION ALL SELECT 'service_visits', 'scheduled_hours', count(*) FILTER (WHERE scheduled_hours < 0) FROM service_visits
  UNION ALL SELECT 'service_visits', 'completed_hours', count(*) FILTER (WHERE completed_hours < 0) FROM service_visits
  UNION ALL SELECT 'service_visits', 'hourly_rate', count(*) FILTER (WHERE hourly_rate < 0) FROM service_visits
  UNION ALL SELECT 'claims', 'claim_amount', count(*) FILTER (WHERE claim_amount < 0) FROM claims
  UNION ALL SELECT 'reconciliation_exceptions', 'exception_amount', count(*) FILTER (WHERE exception_amount < 0) FROM reconciliation_exceptions
),
t AS (SELECT table_name, sum(violations) AS s FROM n GROUP BY 1
      UNION ALL SELECT 'care_clients', 0)
SELECT table_name, column_name, 'WARN' AS status, violations FROM n WHERE violations > 0
UNION ALL SELECT table_name, NULL, 'PASS', 0 FROM t WHERE s = 0
