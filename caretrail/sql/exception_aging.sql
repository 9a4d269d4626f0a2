-- exception_aging: follows the shared prelude in current.sql.
SELECT exception_id, claim_id, exception_type, detected_date, resolved_date, exception_status,
       exception_amount, priority, coalesce(resolved_date, DATE '2025-01-31') - detected_date AS days_open
FROM cur_exceptions WHERE detected_date IS NOT NULL
