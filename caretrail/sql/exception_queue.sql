-- exception_queue: follows the shared prelude in current.sql.
SELECT exception_id, claim_id, exception_type, priority, exception_amount, exception_status,
       coalesce(resolved_date, DATE '2025-01-31') - detected_date AS days_open
FROM cur_exceptions
ORDER BY days_open DESC, exception_id LIMIT 100
