-- check_hours_tolerance: follows the shared prelude in current.sql.
SELECT 'service_visits' AS table_name, 'completed_hours' AS column_name,
       CASE WHEN count(*) FILTER (WHERE visit_status = 'Completed' AND completed_hours > scheduled_hours * 1.2) > 0
            THEN 'WARN' ELSE 'PASS' END AS status,
       count(*) FILTER (WHERE visit_status = 'Completed' AND completed_hours > scheduled_hours * 1.2) AS violations
FROM service_visits
