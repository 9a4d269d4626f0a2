-- visit_claim_reconciliation: follows the shared prelude in current.sql.
, billed AS (
  SELECT visit_id, count(*) AS n, sum(claim_amount) AS amount,
         (SELECT count(*) FROM cur_exceptions e JOIN cur_claims x ON e.claim_id = x.claim_id
          WHERE x.visit_id = c.visit_id) AS disputes
  FROM cur_claims c GROUP BY visit_id
),
joined AS (
  SELECT coalesce(v.visit_id, b.visit_id) AS visit_id, v.visit_id IS NOT NULL AS is_known, v.visit_status,
         coalesce(v.visit_status = 'Completed', false) AS billable,
         CASE WHEN v.visit_id IS NULL THEN NULL WHEN v.visit_status IS DISTINCT FROM 'Completed' THEN 0
              WHEN v.completed_hours > 0 THEN round(v.completed_hours * v.hourly_rate, 2) ELSE 0 END AS expected_amount,
         coalesce(b.n, 0) AS claim_count, coalesce(b.amount, 0) AS claimed_amount, coalesce(b.disputes, 0) AS exception_count
  FROM cur_visits v FULL JOIN billed b ON v.visit_id = b.visit_id
)
SELECT visit_id, visit_status, expected_amount, claim_count, claimed_amount,
       claimed_amount - expected_amount AS difference, exception_count,
       CASE WHEN NOT is_known THEN 'unknown visit' WHEN NOT billable THEN 'not billable'
            WHEN claim_count = 0 THEN 'unbilled' WHEN claim_count > 1 THEN 'billed repeatedly'
            WHEN expected_amount IS NULL THEN 'no rate'
            WHEN abs(claimed_amount - expected_amount) > 0.10 THEN 'amount differs' ELSE 'matched' END AS finding
FROM joined WHERE billable OR claim_count > 0
