-- client_service_summary: follows the shared prelude in current.sql.
, v AS (SELECT client_id, count(*) AS n, sum(completed_hours) AS h, sum(completed_hours * hourly_rate) AS b,
               sum(documentation_delay_days) AS ds, count(documentation_delay_days) AS dn
        FROM cur_visits GROUP BY 1),
c AS (SELECT client_id, count(*) AS n FROM cur_claims GROUP BY 1)
SELECT k.client_id, k.client_name, k.city, k.service_program, coalesce(v.n, 0) AS total_visits,
       v.h AS total_hours, v.b AS total_billed, coalesce(c.n, 0) AS total_claims,
       CASE WHEN (v.dn)::HUGEINT = 0 THEN NULL ELSE (sign((v.ds)::HUGEINT) * sign((v.dn)::HUGEINT) * ((2 * abs((v.ds)::HUGEINT) * 10 + abs((v.dn)::HUGEINT)) // (2 * abs((v.dn)::HUGEINT))))::DOUBLE / 10 END AS avg_doc_delay_days
FROM cur_clients k LEFT JOIN v ON k.client_id = v.client_id LEFT JOIN c ON k.client_id = c.client_id
WHERE k.active_flag
