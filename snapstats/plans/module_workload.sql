-- Workload per module and server, with the module's share of the server's elapsed time.
WITH g AS (
  SELECT server, module, sum(executions)::BIGINT AS executions,
         sum(elapsed_time)::BIGINT AS elapsed_us, sum(cpu_time)::BIGINT AS cpu_us,
         sum(buffer_gets)::BIGINT AS buffer_gets, count(DISTINCT sql_id) AS statements
  FROM {{sql_summary_corrected}} s
  WHERE executions > 0
  GROUP BY server, module
)
SELECT *, CASE WHEN sum(elapsed_us) OVER (PARTITION BY server) <> 0
               THEN elapsed_us / sum(elapsed_us) OVER (PARTITION BY server) END AS share
FROM g
