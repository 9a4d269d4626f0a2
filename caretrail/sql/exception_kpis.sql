-- exception_kpis: follows the shared prelude in current.sql.
SELECT count(*) FILTER (WHERE exception_status IS DISTINCT FROM 'Resolved') AS open_count,
       coalesce(sum(exception_amount) FILTER (WHERE exception_status IS DISTINCT FROM 'Resolved'), 0) AS open_exposure,
       count(*) FILTER (WHERE exception_status IS DISTINCT FROM 'Resolved' AND priority = 'High') AS high_open_count
FROM cur_exceptions
