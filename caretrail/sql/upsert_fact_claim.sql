-- upsert_fact_claim: follows the shared prelude in current.sql.
SELECT *, (year(claim_date) * 10000 + month(claim_date) * 100 + day(claim_date))::INTEGER AS date_key
FROM cur_claims
