-- Statements on two or more servers with fleet totals and the server spending most.
WITH per AS (
  SELECT sql_id, server, sum(executions) AS executions, sum(elapsed_time) AS elapsed_us
  FROM {{sql_summary_corrected}} s WHERE executions > 0 GROUP BY sql_id, server
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sql_id ORDER BY elapsed_us DESC, server) AS rn,
         count(*) OVER (PARTITION BY sql_id) AS servers,
         sum(executions) OVER (PARTITION BY sql_id) AS fleet_exe,
         sum(elapsed_us) OVER (PARTITION BY sql_id) AS fleet_ela
  FROM per
)
SELECT sql_id, servers, fleet_exe::BIGINT AS executions, fleet_ela::BIGINT AS elapsed_us,
       server AS top_server,
       CASE WHEN fleet_ela <> 0 THEN elapsed_us / fleet_ela END AS top_server_share
FROM ranked WHERE rn = 1 AND servers >= 2
