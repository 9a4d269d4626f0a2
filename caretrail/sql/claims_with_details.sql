-- claims_with_details: follows the shared prelude in current.sql.
SELECT c.claim_id, c.visit_id, c.client_id, c.funder_id, c.claim_date, c.claim_amount, c.claim_status,
       c.rejection_reason, c.submitted_late_flag, c.duplicate_candidate_flag, v.service_date, v.service_type,
       v.scheduled_hours, v.completed_hours, v.hourly_rate, k.city, k.service_program, f.funder_name, f.funding_type
FROM cur_claims c LEFT JOIN cur_visits v ON c.visit_id = v.visit_id
LEFT JOIN cur_clients k ON c.client_id = k.client_id LEFT JOIN cur_funders f ON c.funder_id = f.funder_id
