-- funding_ranked: follows the shared prelude in current.sql.
SELECT allocation_id, client_id, funder_id, allocated_amount, total_approved_spend, remaining_funding,
       utilization_pct, at_risk, row_number() OVER (ORDER BY utilization_pct DESC, allocation_id) AS rank
FROM funding
