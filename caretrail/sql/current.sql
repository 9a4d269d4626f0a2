-- Current star rows over the raw extracts, for DuckDB.
-- A row is valid by the cleaning rules; per key the newest extracted_at
-- wins, ties going to the row greatest by its other columns (NULL lowest).
-- Dates count only as exact yyyy-MM-dd calendar dates.
WITH
cur_clients AS (
  SELECT client_id, client_name, city, service_program,
         CASE WHEN regexp_full_match(intake_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(intake_date, '%Y-%m-%d')::DATE END AS intake_date,
         coalesce(active_flag, true) AS active_flag, extracted_at
  FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY extracted_at DESC,
          client_id DESC NULLS LAST, client_name DESC NULLS LAST, city DESC NULLS LAST,
          service_program DESC NULLS LAST, intake_date DESC NULLS LAST, active_flag DESC NULLS LAST) AS rn
        FROM care_clients WHERE client_id IS NOT NULL AND client_name IS NOT NULL)
  WHERE rn = 1
),
cur_workers AS (
  SELECT worker_id, worker_name, worker_type, home_city, weekly_capacity_hours,
         CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(hire_date, '%Y-%m-%d')::DATE END AS hire_date,
         coalesce(active_flag, true) AS active_flag, extracted_at
  FROM (SELECT *, row_number() OVER (PARTITION BY worker_id ORDER BY extracted_at DESC,
          worker_id DESC NULLS LAST, worker_name DESC NULLS LAST, worker_type DESC NULLS LAST,
          home_city DESC NULLS LAST, weekly_capacity_hours DESC NULLS LAST, hire_date DESC NULLS LAST,
          active_flag DESC NULLS LAST) AS rn
        FROM workers WHERE worker_id IS NOT NULL AND worker_name IS NOT NULL)
  WHERE rn = 1
),
cur_funders AS (
  SELECT funder_id, funder_name, funding_type, claim_limit, documentation_sla_days, extracted_at
  FROM (SELECT *, row_number() OVER (PARTITION BY funder_id ORDER BY extracted_at DESC,
          funder_id DESC NULLS LAST, funder_name DESC NULLS LAST, funding_type DESC NULLS LAST,
          claim_limit DESC NULLS LAST, documentation_sla_days DESC NULLS LAST) AS rn
        FROM funders WHERE funder_id IS NOT NULL AND funder_name IS NOT NULL)
  WHERE rn = 1
),
visits_parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(service_date, '%Y-%m-%d')::DATE END AS sd,
         CASE WHEN regexp_full_match(documentation_submitted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(documentation_submitted_date, '%Y-%m-%d')::DATE END AS dsd
  FROM service_visits
),
cur_visits AS (
  SELECT visit_id, client_id, worker_id, sd AS service_date, service_type, scheduled_hours,
         completed_hours, hourly_rate, visit_status, dsd AS documentation_submitted_date,
         documentation_delay_days, extracted_at
  FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY extracted_at DESC,
          visit_id DESC NULLS LAST, client_id DESC NULLS LAST, worker_id DESC NULLS LAST,
          service_date DESC NULLS LAST, service_type DESC NULLS LAST, scheduled_hours DESC NULLS LAST,
          completed_hours DESC NULLS LAST, hourly_rate DESC NULLS LAST, visit_status DESC NULLS LAST,
          documentation_submitted_date DESC NULLS LAST, documentation_delay_days DESC NULLS LAST) AS rn
        FROM visits_parsed
        WHERE visit_id IS NOT NULL AND client_id IS NOT NULL AND worker_id IS NOT NULL
          AND sd IS NOT NULL AND scheduled_hours >= 0)
  WHERE rn = 1
),
claims_parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(claim_date, '%Y-%m-%d')::DATE END AS cd
  FROM claims
),
cur_claims AS (
  SELECT claim_id, visit_id, client_id, funder_id, cd AS claim_date, claim_amount, claim_status,
         rejection_reason, coalesce(submitted_late_flag, false) AS submitted_late_flag,
         coalesce(duplicate_candidate_flag, false) AS duplicate_candidate_flag, extracted_at
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY extracted_at DESC,
          claim_id DESC NULLS LAST, visit_id DESC NULLS LAST, client_id DESC NULLS LAST,
          funder_id DESC NULLS LAST, claim_date DESC NULLS LAST, claim_amount DESC NULLS LAST,
          claim_status DESC NULLS LAST, rejection_reason DESC NULLS LAST,
          submitted_late_flag DESC NULLS LAST, duplicate_candidate_flag DESC NULLS LAST) AS rn
        FROM claims_parsed
        WHERE claim_id IS NOT NULL AND visit_id IS NOT NULL AND cd IS NOT NULL AND claim_amount >= 0)
  WHERE rn = 1
),
exceptions_parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(detected_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(detected_date, '%Y-%m-%d')::DATE END AS dd,
         CASE WHEN regexp_full_match(resolved_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(resolved_date, '%Y-%m-%d')::DATE END AS rd
  FROM reconciliation_exceptions
),
cur_exceptions AS (
  SELECT exception_id, claim_id, exception_type, dd AS detected_date, rd AS resolved_date,
         exception_status, exception_amount, priority, extracted_at
  FROM (SELECT *, row_number() OVER (PARTITION BY exception_id ORDER BY extracted_at DESC,
          exception_id DESC NULLS LAST, claim_id DESC NULLS LAST, exception_type DESC NULLS LAST,
          detected_date DESC NULLS LAST, resolved_date DESC NULLS LAST,
          exception_status DESC NULLS LAST, exception_amount DESC NULLS LAST,
          priority DESC NULLS LAST) AS rn
        FROM exceptions_parsed
        WHERE exception_id IS NOT NULL AND claim_id IS NOT NULL AND exception_type IS NOT NULL
          AND dd IS NOT NULL AND exception_amount >= 0)
  WHERE rn = 1
),
allocations_parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(allocation_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(allocation_start_date, '%Y-%m-%d')::DATE END AS asd,
         CASE WHEN regexp_full_match(allocation_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(allocation_end_date, '%Y-%m-%d')::DATE END AS aed
  FROM funding_allocations
),
cur_allocations AS (
  SELECT allocation_id, client_id, funder_id, asd AS allocation_start_date,
         aed AS allocation_end_date, allocated_amount, approved_hours, extracted_at
  FROM (SELECT *, row_number() OVER (PARTITION BY allocation_id ORDER BY extracted_at DESC,
          allocation_id DESC NULLS LAST, client_id DESC NULLS LAST, funder_id DESC NULLS LAST,
          allocation_start_date DESC NULLS LAST, allocation_end_date DESC NULLS LAST,
          allocated_amount DESC NULLS LAST, approved_hours DESC NULLS LAST) AS rn
        FROM allocations_parsed
        WHERE allocation_id IS NOT NULL AND client_id IS NOT NULL AND funder_id IS NOT NULL
          AND allocated_amount >= 0)
  WHERE rn = 1
),
pair_spend AS (
  SELECT client_id, funder_id, sum(claim_amount) AS spend
  FROM cur_claims WHERE claim_status = 'Approved'
  GROUP BY client_id, funder_id
),
funding AS (
  SELECT a.allocation_id, a.client_id, a.funder_id, a.allocation_start_date, a.allocation_end_date,
         a.allocated_amount, a.approved_hours,
         coalesce(s.spend, 0) AS total_approved_spend,
         a.allocated_amount - coalesce(s.spend, 0) AS remaining_funding,
         CASE WHEN a.allocated_amount = 0 THEN 0.0
              ELSE coalesce(s.spend, 0)::DOUBLE * 100 / a.allocated_amount::DOUBLE END AS utilization_pct,
         a.allocated_amount > 0 AND coalesce(s.spend, 0) * 100 >= a.allocated_amount * 90 AS at_risk
  FROM cur_allocations a LEFT JOIN pair_spend s
    ON a.client_id = s.client_id AND a.funder_id = s.funder_id
),
client_hours AS (
  SELECT client_id, sum(completed_hours) AS hours
  FROM cur_visits WHERE visit_status = 'Completed' GROUP BY client_id
)
