-- Statement deltas as the monitoring source defines them: keep intervals with
-- elapsed_s > 0 and cumulative executions > 0 first, then subtract the cursor's
-- previous kept row (missing previous = 0).
WITH snap AS (
  SELECT s.*, CASE WHEN lag(snap_time) OVER w > startup_time
                   THEN date_diff('second', lag(snap_time) OVER w, snap_time) END AS elapsed_s
  FROM (SELECT DISTINCT server, dbid, instance_number, snap_id, snap_time, startup_time
        FROM snaps) s
  WINDOW w AS (PARTITION BY server, dbid, instance_number ORDER BY snap_id)
), utc AS (
  SELECT z.*, CASE WHEN timezone(time_zone, timezone('UTC', later_utc - INTERVAL 1 HOUR)) = snap_time
                   THEN later_utc - INTERVAL 1 HOUR ELSE later_utc END AS time
  FROM (SELECT snap.*, v.time_zone,
               timezone('UTC', timezone(v.time_zone, snap_time)) AS later_utc
        FROM snap JOIN servers v USING (server)) z
), joined AS (
  SELECT c.*, u.time, u.elapsed_s, i.db_name, i.host_name
  FROM (SELECT DISTINCT * FROM sql_stats) c
  JOIN utc u USING (server, dbid, instance_number, snap_id)
  JOIN (SELECT DISTINCT server, dbid, instance_number, startup_time, db_name, host_name
        FROM db_instances) i
    ON i.server = u.server AND i.dbid = u.dbid AND i.instance_number = u.instance_number
   AND i.startup_time = u.startup_time
  WHERE u.elapsed_s > 0 AND c.executions > 0
)
SELECT server, time, snap_id, db_name, host_name, coalesce(t.name, 'unknown') AS command_name,
       sql_id, old_hash_value, text_subset, module, elapsed_s,
       executions - coalesce(lag(executions) OVER w, 0) AS executions,
       sorts - coalesce(lag(sorts) OVER w, 0) AS sorts,
       fetches - coalesce(lag(fetches) OVER w, 0) AS fetches,
       px_servers_executions - coalesce(lag(px_servers_executions) OVER w, 0) AS px_servers_executions,
       end_of_fetch_count - coalesce(lag(end_of_fetch_count) OVER w, 0) AS end_of_fetch_count,
       loads - coalesce(lag(loads) OVER w, 0) AS loads,
       invalidations - coalesce(lag(invalidations) OVER w, 0) AS invalidations,
       parse_calls - coalesce(lag(parse_calls) OVER w, 0) AS parse_calls,
       disk_reads - coalesce(lag(disk_reads) OVER w, 0) AS disk_reads,
       direct_writes - coalesce(lag(direct_writes) OVER w, 0) AS direct_writes,
       buffer_gets - coalesce(lag(buffer_gets) OVER w, 0) AS buffer_gets,
       plsql_exec_time - coalesce(lag(plsql_exec_time) OVER w, 0) AS plsql_exec_time,
       java_exec_time - coalesce(lag(java_exec_time) OVER w, 0) AS java_exec_time,
       rows_processed - coalesce(lag(rows_processed) OVER w, 0) AS rows_processed,
       cpu_time - coalesce(lag(cpu_time) OVER w, 0) AS cpu_time,
       elapsed_time - coalesce(lag(elapsed_time) OVER w, 0) AS elapsed_time
FROM joined LEFT JOIN command_types t ON t.action = joined.command_type
WINDOW w AS (PARTITION BY server, dbid, instance_number, old_hash_value, text_subset, address,
             sql_id ORDER BY snap_id)
