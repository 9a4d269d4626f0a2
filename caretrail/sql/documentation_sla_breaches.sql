-- documentation_sla_breaches: follows the shared prelude in current.sql.
, billed AS (SELECT DISTINCT visit_id, funder_id FROM cur_claims WHERE visit_id IS NOT NULL AND funder_id IS NOT NULL),
g AS (SELECT b.funder_id, f.funder_name, f.documentation_sla_days, count(*) AS billed_visits,
             count(*) FILTER (WHERE v.documentation_delay_days > f.documentation_sla_days) AS late_visits
      FROM billed b JOIN cur_visits v ON b.visit_id = v.visit_id
      JOIN cur_funders f ON b.funder_id = f.funder_id
      WHERE v.visit_status = 'Completed'
      GROUP BY 1, 2, 3)
SELECT *, CASE WHEN billed_visits = 0 THEN NULL
               ELSE ((2 * late_visits * 1000 + billed_visits) // (2 * billed_visits))::DOUBLE / 10 END AS breach_rate_pct
FROM g
