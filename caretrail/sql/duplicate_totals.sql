-- duplicate_totals: follows the shared prelude in current.sql.
SELECT count(*) AS total_duplicates, coalesce(sum(claim_amount), 0) AS total_exposure
FROM cur_claims WHERE duplicate_candidate_flag AND funder_id IS NOT NULL
