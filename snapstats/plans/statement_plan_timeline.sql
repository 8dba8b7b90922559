-- Plan in use per instance, statement and snapshot, beside the interval's work from
-- restart-safe cursor deltas (previous captured row of the cursor within the same
-- incarnation, missing previous = 0, kept when elapsed_s > 0 and cumulative
-- executions > 0).  Per-execution time is rounded half away from zero to tenths.
WITH snap AS (
  SELECT s.*, CASE WHEN lag(snap_time) OVER w > startup_time
                   THEN date_diff('second', lag(snap_time) OVER w, snap_time) END AS elapsed_s
  FROM (SELECT DISTINCT server, dbid, instance_number, snap_id, snap_time, startup_time
        FROM snaps) s
  WINDOW w AS (PARTITION BY server, dbid, instance_number ORDER BY snap_id)
), deltas AS (
  SELECT * FROM (
    SELECT c.server, c.dbid, c.instance_number, c.snap_id, c.sql_id, s.elapsed_s,
           c.executions AS cumulative_executions,
           c.executions - coalesce(lag(c.executions) OVER w, 0) AS executions,
           c.elapsed_time - coalesce(lag(c.elapsed_time) OVER w, 0) AS elapsed_time
    FROM (SELECT DISTINCT * FROM sql_stats) c
    JOIN snap s USING (server, dbid, instance_number, snap_id)
    WINDOW w AS (PARTITION BY c.server, c.dbid, c.instance_number, c.old_hash_value,
                 c.text_subset, c.address, c.sql_id, s.startup_time ORDER BY c.snap_id)
  ) d WHERE elapsed_s > 0 AND cumulative_executions > 0
), work AS (
  SELECT server, dbid, instance_number, snap_id, sql_id,
         sum(executions) AS executions, sum(elapsed_time) AS elapsed_us
  FROM deltas GROUP BY server, dbid, instance_number, snap_id, sql_id
), plans AS (
  SELECT server, dbid, instance_number, snap_id, sql_id,
         list(DISTINCT plan_hash_value ORDER BY plan_hash_value) AS plans
  FROM plan_usage GROUP BY server, dbid, instance_number, snap_id, sql_id
), t AS (
  SELECT * FROM plans FULL JOIN work USING (server, dbid, instance_number, snap_id, sql_id)
)
SELECT server, dbid, instance_number, snap_id, sql_id, plans,
       CASE WHEN len(plans) = 1 THEN plans[1] END AS plan_hash_value,
       CASE WHEN plans IS NOT NULL THEN coalesce(prev_plans <> plans, false) END AS plan_changed,
       executions, elapsed_us,
       CASE WHEN executions > 0
            THEN (sign(elapsed_us) * ((20 * abs(elapsed_us::HUGEINT) + executions)
                                      // (2 * executions)) / 10)::DECIMAL(38,1) END AS us_per_exe
FROM (
  SELECT t.*, last_value(plans IGNORE NULLS) OVER (
           PARTITION BY server, dbid, instance_number, sql_id ORDER BY snap_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_plans
  FROM t
) x
