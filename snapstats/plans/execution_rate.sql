-- Executions per second by command over the last day before midnight of the latest
-- interval's date (24 to 48 hours); exact ratio must exceed 1.
WITH s AS (SELECT * FROM {{sql_summary}} x WHERE executions > 0),
bound AS (SELECT max(time) AS end_time FROM {{sql_summary}} y),
g AS (
  SELECT server, time, command_name, sum(executions)::HUGEINT AS exe, max(elapsed_s) AS secs
  FROM s, bound
  WHERE time <= end_time AND time > CAST(CAST(end_time AS DATE) AS TIMESTAMP) - INTERVAL 24 HOUR
  GROUP BY server, time, command_name
)
SELECT server, time, command_name,
       (sign(exe) * ((2 * abs(exe) + secs) // (2 * secs)))::BIGINT AS exe_per_s
FROM g WHERE exe > secs
