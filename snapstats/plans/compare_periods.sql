-- Elapsed time of each statement over the last 24 hours against the same hours a week
-- earlier, split into the effect of more executions and of slower ones.
WITH s AS (
  SELECT * FROM {{sql_summary_corrected}} c
), e AS (
  SELECT max(time) AS t FROM s
), p AS (
  SELECT s.*, time > e.t - INTERVAL 24 HOUR AND time <= e.t AS now,
         time > e.t - INTERVAL 192 HOUR AND time <= e.t - INTERVAL 168 HOUR AS base
  FROM s, e WHERE executions > 0
), g AS (
  SELECT server, sql_id,
         coalesce(sum(executions) FILTER (now), 0) AS x, coalesce(sum(executions) FILTER (base), 0) AS bx,
         coalesce(sum(elapsed_time) FILTER (now), 0) AS u, coalesce(sum(elapsed_time) FILTER (base), 0) AS bu
  FROM p WHERE now OR base GROUP BY server, sql_id
), v AS (
  SELECT *, CASE WHEN bx = 0 THEN u - bu
                 ELSE sign((x - bx) * bu) * ((2 * abs((x - bx) * bu) + bx) // (2 * bx)) END AS volume
  FROM g
)
SELECT server, sql_id, x::BIGINT AS executions, bx::BIGINT AS base_executions,
       u::BIGINT AS elapsed_us, bu::BIGINT AS base_elapsed_us, (u - bu)::BIGINT AS change_us,
       volume::BIGINT AS volume_us, (u - bu - volume)::BIGINT AS slower_us
FROM v
