-- upsert_fact_allocation: follows the shared prelude in current.sql.
SELECT *, (year(allocation_start_date) * 10000 + month(allocation_start_date) * 100 + day(allocation_start_date))::INTEGER AS date_key
FROM cur_allocations
