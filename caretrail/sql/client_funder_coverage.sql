-- client_funder_coverage: follows the shared prelude in current.sql.
, given AS (
  SELECT client_id, funder_id, count(*) AS n, coalesce(sum(approved_hours), 0) AS hours
  FROM cur_allocations GROUP BY 1, 2
),
used AS (
  SELECT v.client_id, c.funder_id, count(*) AS n, coalesce(sum(v.completed_hours), 0) AS hours
  FROM cur_visits v JOIN (SELECT DISTINCT visit_id, funder_id FROM cur_claims WHERE funder_id IS NOT NULL) c
    ON v.visit_id = c.visit_id
  WHERE v.visit_status = 'Completed' GROUP BY 1, 2
)
SELECT client_id, funder_id, coalesce(g.n, 0) AS allocations, coalesce(g.hours, 0) AS approved_hours,
       coalesce(u.n, 0) AS completed_visits, coalesce(u.hours, 0) AS completed_hours,
       coalesce(g.hours, 0) - coalesce(u.hours, 0) AS remaining_hours,
       CASE WHEN coalesce(g.hours, 0) <> 0
            THEN coalesce(u.hours, 0)::DOUBLE * 100 / g.hours::DOUBLE END AS used_pct
FROM given g FULL JOIN used u USING (client_id, funder_id)
