-- Daily executions, elapsed and CPU time per command type, restart-safe deltas.
SELECT server, CAST(time AS DATE) AS day, command_name,
       sum(executions)::BIGINT AS executions, sum(elapsed_time)::BIGINT AS elapsed_us,
       sum(cpu_time)::BIGINT AS cpu_us, count(DISTINCT sql_id) AS statements
FROM {{sql_summary_corrected}} s
WHERE executions > 0
GROUP BY ALL
