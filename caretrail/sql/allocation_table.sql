-- allocation_table: follows the shared prelude in current.sql.
, k AS (SELECT count(*) FILTER (WHERE at_risk) AS at_risk_count FROM funding)
SELECT f.allocation_id, f.client_id, f.funder_id, f.allocated_amount, f.total_approved_spend, f.remaining_funding,
       CASE WHEN f.allocated_amount = 0 THEN 0.0 ELSE CASE WHEN ((f.allocated_amount) * 100)::HUGEINT = 0 THEN NULL ELSE (sign(((f.total_approved_spend) * 100)::HUGEINT) * sign(((f.allocated_amount) * 100)::HUGEINT) * ((2 * abs(((f.total_approved_spend) * 100)::HUGEINT) * 1000 + abs(((f.allocated_amount) * 100)::HUGEINT)) // (2 * abs(((f.allocated_amount) * 100)::HUGEINT))))::DOUBLE / 10 END END AS utilization_pct,
       f.at_risk, k.at_risk_count
FROM (SELECT * FROM funding ORDER BY utilization_pct DESC, allocation_id LIMIT 100) f, k
