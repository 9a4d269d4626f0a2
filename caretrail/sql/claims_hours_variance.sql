-- claims_hours_variance: follows the shared prelude in current.sql.
SELECT c.claim_id, v.completed_hours - v.scheduled_hours AS hours_variance,
       CASE WHEN v.scheduled_hours IS NULL OR v.scheduled_hours = 0 OR v.completed_hours IS NULL THEN 0.0
            ELSE (v.completed_hours - v.scheduled_hours)::DOUBLE / v.scheduled_hours::DOUBLE END AS hours_variance_ratio
FROM cur_claims c LEFT JOIN cur_visits v ON c.visit_id = v.visit_id
