-- upsert_fact_service_visit: follows the shared prelude in current.sql.
SELECT *, (year(service_date) * 10000 + month(service_date) * 100 + day(service_date))::INTEGER AS date_key
FROM cur_visits
