-- claim_reason_summary: follows the shared prelude in current.sql.
, r AS (
  SELECT c.claim_id, coalesce(v.documentation_delay_days, 0) AS d, c.submitted_late_flag, c.duplicate_candidate_flag,
         coalesce(c.claim_amount, 0) AS a, f.funding_type
  FROM cur_claims c LEFT JOIN cur_visits v ON c.visit_id = v.visit_id LEFT JOIN cur_funders f ON c.funder_id = f.funder_id),
p AS (
  SELECT claim_id, concat_ws('; ',
    CASE WHEN d > -1 AND d <= 0 THEN 'No delay' WHEN d > 0 AND d <= 5 THEN 'Minor delay (1-5d)'
         WHEN d > 5 AND d <= 15 THEN 'Moderate delay (6-15d)' WHEN d > 15 AND d <= 100 THEN 'Severe delay (>15d)' END,
    CASE WHEN submitted_late_flag THEN 'Late submission' ELSE 'On-time' END,
    CASE WHEN duplicate_candidate_flag THEN 'Duplicate candidate' ELSE 'No duplicate flag' END,
    CASE WHEN a > -1 AND a <= 0 THEN 'Low value' WHEN a > 0 AND a <= 200 THEN 'Medium value'
         WHEN a > 200 AND a <= 500 THEN 'High value' WHEN a > 500 AND a <= 10000 THEN 'Very high value' END,
    CASE WHEN funding_type IS NULL THEN 'Unknown funder' WHEN funding_type = 'Provincial' THEN 'Provincial funder'
         WHEN funding_type = 'Federal' THEN 'Federal funder' WHEN funding_type = 'Municipal' THEN 'Municipal funder'
         WHEN funding_type = 'Private Insurance' THEN 'Private insurance' END) AS s
  FROM r)
SELECT claim_id, CASE WHEN s = '' THEN 'Standard review' ELSE s END AS reason_summary FROM p
