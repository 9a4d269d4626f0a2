-- monthly_operations: follows the shared prelude in current.sql.
, months AS (SELECT range::INTEGER AS month FROM range(1, 13)),
v AS (SELECT month(service_date) AS month, count(*) AS n, sum(completed_hours) AS h,
             sum(completed_hours * hourly_rate) AS b
      FROM cur_visits WHERE visit_status = 'Completed' AND year(service_date) = 2024 GROUP BY 1),
c AS (SELECT month(claim_date) AS month, count(*) AS n, count(*) FILTER (WHERE claim_status = 'Approved') AS a
      FROM cur_claims WHERE year(claim_date) = 2024 GROUP BY 1),
e AS (SELECT month(detected_date) AS month, count(*) AS n
      FROM cur_exceptions WHERE year(detected_date) = 2024 GROUP BY 1)
SELECT 2024 AS year, m.month, coalesce(v.n, 0) AS total_visits, v.h AS total_completed_hours,
       v.b AS total_billed_amount, coalesce(c.n, 0) AS total_claims, coalesce(c.a, 0) AS approved_claims,
       CASE WHEN (coalesce(c.n, 0))::HUGEINT = 0 THEN NULL ELSE (sign((coalesce(c.a, 0))::HUGEINT) * sign((coalesce(c.n, 0))::HUGEINT) * ((2 * abs((coalesce(c.a, 0))::HUGEINT) * 1000 + abs((coalesce(c.n, 0))::HUGEINT)) // (2 * abs((coalesce(c.n, 0))::HUGEINT))))::DOUBLE / 10 END AS approval_rate_pct, coalesce(e.n, 0) AS exception_count
FROM months m LEFT JOIN v USING (month) LEFT JOIN c USING (month) LEFT JOIN e USING (month)
