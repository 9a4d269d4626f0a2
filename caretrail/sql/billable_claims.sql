-- billable_claims: follows the shared prelude in current.sql.
SELECT visit_id, client_id, service_date,
       CASE WHEN completed_hours > 0 THEN round(completed_hours * hourly_rate, 2) ELSE 0 END AS billable_amount
FROM cur_visits WHERE visit_status = 'Completed' AND service_date IS NOT NULL
