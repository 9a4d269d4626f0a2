-- allocation_ledger: follows the shared prelude in current.sql.
, candidates AS (
  SELECT c.*, a.allocation_id, a.allocated_amount,
         row_number() OVER (PARTITION BY c.claim_id
           ORDER BY a.allocation_end_date, a.allocation_start_date, a.allocation_id) AS choice
  FROM cur_claims c LEFT JOIN cur_allocations a
    ON a.client_id = c.client_id AND a.funder_id = c.funder_id
   AND c.claim_date BETWEEN a.allocation_start_date AND a.allocation_end_date
  WHERE c.claim_status = 'Approved'
),
charged AS (
  SELECT *, CASE WHEN allocation_id IS NOT NULL THEN allocated_amount - sum(claim_amount) OVER (
           PARTITION BY allocation_id ORDER BY claim_date, claim_id ROWS UNBOUNDED PRECEDING) END AS balance_after
  FROM candidates WHERE choice = 1
)
SELECT claim_id, client_id, funder_id, claim_date, claim_amount, allocation_id, balance_after,
       balance_after < 0 AS overdrawn
FROM charged
