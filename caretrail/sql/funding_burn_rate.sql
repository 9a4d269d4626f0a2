-- funding_burn_rate: follows the shared prelude in current.sql.
, months AS (
  SELECT a.*, least(a.allocation_end_date, DATE '2025-01-31') AS seen,
         unnest(generate_series(date_trunc('month', a.allocation_start_date)::TIMESTAMP,
                least(a.allocation_end_date, DATE '2025-01-31')::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS m
  FROM cur_allocations a
  WHERE a.allocation_end_date >= a.allocation_start_date AND a.allocation_start_date <= DATE '2025-01-31'
),
spent AS (
  SELECT m.allocation_id, m.m, least(last_day(m.m), m.seen) AS upto,
         coalesce(sum(c.claim_amount) FILTER (c.claim_date >= m.m), 0) AS approved_spend,
         coalesce(sum(c.claim_amount), 0) AS cumulative_spend
  FROM months m LEFT JOIN cur_claims c
    ON c.client_id = m.client_id AND c.funder_id = m.funder_id AND c.claim_status = 'Approved'
   AND c.claim_date BETWEEN m.allocation_start_date AND least(last_day(m.m), m.seen)
  GROUP BY ALL
)
SELECT m.allocation_id, strftime(m.m, '%Y-%m') AS month, m.client_id, m.funder_id, m.allocated_amount,
       s.approved_spend, s.cumulative_spend,
       CASE WHEN m.allocated_amount <> 0 THEN s.cumulative_spend::DOUBLE * 100 / m.allocated_amount::DOUBLE END AS spent_pct,
       (s.upto - m.allocation_start_date + 1) * 100.0::DOUBLE
         / (m.allocation_end_date - m.allocation_start_date + 1) AS elapsed_pct,
       s.cumulative_spend * (m.allocation_end_date - m.allocation_start_date + 1)
         > m.allocated_amount * (s.upto - m.allocation_start_date + 1) AS early_overspend
FROM months m JOIN spent s ON m.allocation_id = s.allocation_id AND m.m = s.m
