-- funder_summary: follows the shared prelude in current.sql.
, g AS (SELECT funder_id, sum(allocated_amount) AS allocated, sum(total_approved_spend) AS approved_spend
        FROM funding WHERE funder_id IS NOT NULL GROUP BY 1)
SELECT g.funder_id, f.funder_name, g.allocated, g.approved_spend, g.allocated - g.approved_spend AS remaining,
       CASE WHEN g.allocated = 0 THEN 0.0 ELSE CASE WHEN ((g.allocated) * 100)::HUGEINT = 0 THEN NULL ELSE (sign(((g.approved_spend) * 100)::HUGEINT) * sign(((g.allocated) * 100)::HUGEINT) * ((2 * abs(((g.approved_spend) * 100)::HUGEINT) * 1000 + abs(((g.allocated) * 100)::HUGEINT)) // (2 * abs(((g.allocated) * 100)::HUGEINT))))::DOUBLE / 10 END END AS utilization_pct
FROM g LEFT JOIN cur_funders f ON g.funder_id = f.funder_id
