-- exception_exposure_by_type: follows the shared prelude in current.sql.
SELECT exception_type, count(*) AS exception_count, sum(exception_amount) AS exposure
FROM cur_exceptions WHERE exception_type IS NOT NULL GROUP BY 1
