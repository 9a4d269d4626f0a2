-- executive_kpis: follows the shared prelude in current.sql.
, v AS (SELECT count(*) AS total_visits, count(*) FILTER (WHERE visit_status = 'Completed') AS completed_visits,
               coalesce(sum(completed_hours), 0) AS completed_hours FROM cur_visits),
c AS (SELECT coalesce(sum(claim_amount), 0) AS t,
             coalesce(sum(claim_amount) FILTER (WHERE claim_status = 'Approved'), 0) AS a FROM cur_claims),
e AS (SELECT count(*) FILTER (WHERE exception_status IS DISTINCT FROM 'Resolved') AS o,
             coalesce(sum(exception_amount) FILTER (WHERE exception_status IS DISTINCT FROM 'Resolved'), 0) AS x
      FROM cur_exceptions),
r AS (SELECT count(*) FILTER (WHERE utilization_pct >= 90) AS k FROM funding)
SELECT total_visits, completed_visits, completed_hours, c.t AS total_claim_dollars,
       c.a AS approved_claim_dollars,
       CASE WHEN c.t > 0 THEN CASE WHEN ((c.t) * 100)::HUGEINT = 0 THEN NULL ELSE (sign(((c.a) * 100)::HUGEINT) * sign(((c.t) * 100)::HUGEINT) * ((2 * abs(((c.a) * 100)::HUGEINT) * 1000 + abs(((c.t) * 100)::HUGEINT)) // (2 * abs(((c.t) * 100)::HUGEINT))))::DOUBLE / 10 END ELSE 0.0 END AS approval_rate,
       e.o AS open_exceptions, e.x AS open_exception_exposure, r.k AS funding_at_risk_count
FROM v, c, e, r
