-- claims_with_visits: follows the shared prelude in current.sql.
SELECT c.claim_id, c.visit_id, c.client_id, c.funder_id, c.claim_date, c.claim_amount, c.claim_status,
       c.rejection_reason, c.submitted_late_flag, c.duplicate_candidate_flag, v.worker_id, v.service_date,
       v.service_type, v.scheduled_hours, v.completed_hours, v.hourly_rate, v.visit_status,
       v.documentation_submitted_date, v.documentation_delay_days
FROM cur_claims c LEFT JOIN cur_visits v ON c.visit_id = v.visit_id
