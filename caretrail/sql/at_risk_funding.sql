-- at_risk_funding: follows the shared prelude in current.sql.
SELECT * FROM funding WHERE utilization_pct >= 90
