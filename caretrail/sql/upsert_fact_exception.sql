-- upsert_fact_exception: follows the shared prelude in current.sql.
SELECT *, (year(detected_date) * 10000 + month(detected_date) * 100 + day(detected_date))::INTEGER AS date_key
FROM cur_exceptions
