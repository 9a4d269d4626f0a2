-- claim_limit_breaches: follows the shared prelude in current.sql.
SELECT c.funder_id, f.funder_name, strftime(c.claim_date, '%Y-%m') AS month, count(*) AS breach_count,
       sum(c.claim_amount) AS breached_amount, sum(c.claim_amount - f.claim_limit) AS excess_amount
FROM cur_claims c JOIN cur_funders f ON c.funder_id = f.funder_id
WHERE c.claim_amount > f.claim_limit
GROUP BY 1, 2, 3
