-- dedupe_service_visits: follows the shared prelude in current.sql.
SELECT visit_id, client_id, worker_id, service_date, service_type, scheduled_hours, completed_hours, hourly_rate,
       visit_status, documentation_submitted_date, documentation_delay_days, extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY extracted_at DESC,
        visit_id DESC NULLS LAST, client_id DESC NULLS LAST, worker_id DESC NULLS LAST,
        service_date DESC NULLS LAST, service_type DESC NULLS LAST, scheduled_hours DESC NULLS LAST,
        completed_hours DESC NULLS LAST, hourly_rate DESC NULLS LAST, visit_status DESC NULLS LAST,
        documentation_submitted_date DESC NULLS LAST, documentation_delay_days DESC NULLS LAST) AS rn
      FROM service_visits WHERE visit_id IS NOT NULL) WHERE rn = 1
