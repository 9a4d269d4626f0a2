-- exceptions_with_claims: follows the shared prelude in current.sql.
SELECT e.exception_id, e.claim_id, e.exception_type, e.detected_date, e.resolved_date, e.exception_status,
       e.exception_amount, e.priority, c.claim_amount, c.claim_status, c.client_id, c.funder_id
FROM cur_exceptions e LEFT JOIN cur_claims c ON e.claim_id = c.claim_id
