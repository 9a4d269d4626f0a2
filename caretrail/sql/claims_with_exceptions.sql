-- claims_with_exceptions: follows the shared prelude in current.sql.
SELECT DISTINCT claim_id FROM cur_exceptions WHERE claim_id IS NOT NULL
