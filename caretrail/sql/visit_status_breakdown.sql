-- visit_status_breakdown: follows the shared prelude in current.sql.
SELECT visit_status, count(*) AS visit_count FROM cur_visits WHERE visit_status IS NOT NULL GROUP BY 1
