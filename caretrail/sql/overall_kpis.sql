-- overall_kpis: follows the shared prelude in current.sql.
, lc AS (SELECT * FROM cur_claims WHERE visit_id IN (SELECT visit_id FROM cur_visits)),
le AS (SELECT * FROM cur_exceptions WHERE claim_id IN (SELECT claim_id FROM lc)),
v AS (SELECT count(*) AS tv, count(*) FILTER (WHERE visit_status = 'Completed') AS cv,
             sum(completed_hours) AS th, sum(completed_hours * hourly_rate) AS tb FROM cur_visits),
c AS (SELECT count(*) AS tc, count(*) FILTER (WHERE claim_status = 'Approved') AS ac FROM lc),
e AS (SELECT count(*) AS te, sum(exception_amount) AS ev FROM le)
SELECT tv AS total_visits, cv AS completed_visits, CASE WHEN (tv)::HUGEINT = 0 THEN NULL ELSE (sign((cv)::HUGEINT) * sign((tv)::HUGEINT) * ((2 * abs((cv)::HUGEINT) * 1000 + abs((tv)::HUGEINT)) // (2 * abs((tv)::HUGEINT))))::DOUBLE / 10 END AS completion_rate_pct,
       th AS total_hours, tb AS total_billed, tc AS total_claims,
       CASE WHEN (tc)::HUGEINT = 0 THEN NULL ELSE (sign((ac)::HUGEINT) * sign((tc)::HUGEINT) * ((2 * abs((ac)::HUGEINT) * 1000 + abs((tc)::HUGEINT)) // (2 * abs((tc)::HUGEINT))))::DOUBLE / 10 END AS overall_approval_rate_pct, te AS total_exceptions, ev AS total_exception_value
FROM v, c, e
