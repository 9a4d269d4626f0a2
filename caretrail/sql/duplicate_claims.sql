-- duplicate_claims: follows the shared prelude in current.sql.
SELECT claim_id, visit_id, client_id, funder_id, claim_amount, claim_status, submitted_late_flag,
       duplicate_candidate_flag, rejection_reason, claim_date
FROM cur_claims WHERE duplicate_candidate_flag
