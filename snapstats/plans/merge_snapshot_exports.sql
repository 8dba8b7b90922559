-- Merge counts into empty history: distinct rows are stored unless a required column
-- is NULL or another distinct row shares the table's key.
WITH t AS (
  SELECT 'servers' AS table_name, (SELECT count(*) FROM servers) AS rows_read,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM servers)) AS distinct_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM servers) d
          WHERE server IS NULL OR service IS NULL OR username IS NULL OR time_zone IS NULL
             OR registered_at IS NULL
             OR (SELECT count(*) FROM (SELECT DISTINCT * FROM servers) e
                 WHERE e.server IS NOT DISTINCT FROM d.server) > 1) AS quarantined
  UNION ALL
  SELECT 'db_instances', (SELECT count(*) FROM db_instances),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM db_instances)),
         (SELECT count(*) FROM (SELECT *, count(*) OVER (PARTITION BY server, dbid, instance_number, startup_time) AS v
                                FROM (SELECT DISTINCT * FROM db_instances)) d
          WHERE v > 1 OR server IS NULL OR dbid IS NULL OR instance_number IS NULL OR startup_time IS NULL
             OR version IS NULL OR platform_name IS NULL OR instance_name IS NULL OR db_name IS NULL
             OR host_name IS NULL OR parallel IS NULL)
  UNION ALL
  SELECT 'current_instances', (SELECT count(*) FROM current_instances),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM current_instances)),
         (SELECT count(*) FROM (SELECT *, count(*) OVER (PARTITION BY server) AS v
                                FROM (SELECT DISTINCT * FROM current_instances)) d
          WHERE v > 1 OR server IS NULL OR dbid IS NULL OR instance_number IS NULL)
  UNION ALL
  SELECT 'snaps', (SELECT count(*) FROM snaps), (SELECT count(*) FROM (SELECT DISTINCT * FROM snaps)),
         (SELECT count(*) FROM (SELECT *, count(*) OVER (PARTITION BY server, dbid, instance_number, snap_id) AS v
                                FROM (SELECT DISTINCT * FROM snaps)) d
          WHERE v > 1 OR server IS NULL OR dbid IS NULL OR instance_number IS NULL OR snap_id IS NULL
             OR snap_time IS NULL OR startup_time IS NULL OR snap_level IS NULL)
  UNION ALL
  SELECT 'event_names', (SELECT count(*) FROM event_names),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM event_names)),
         (SELECT count(*) FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS v
                                FROM (SELECT DISTINCT * FROM event_names)) d
          WHERE v > 1 OR event_id IS NULL OR name IS NULL OR wait_class IS NULL OR wait_class_id IS NULL)
  UNION ALL
  SELECT 'sys_events', (SELECT count(*) FROM sys_events),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM sys_events)),
         (SELECT count(*) FROM (SELECT *, count(*) OVER (PARTITION BY server, dbid, instance_number, snap_id, event_id) AS v
                                FROM (SELECT DISTINCT * FROM sys_events)) d
          WHERE v > 1 OR server IS NULL OR dbid IS NULL OR instance_number IS NULL OR snap_id IS NULL
             OR event_id IS NULL OR event IS NULL OR total_waits IS NULL OR time_waited_micro IS NULL)
  UNION ALL
  SELECT 'sys_stats', (SELECT count(*) FROM sys_stats),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM sys_stats)),
         (SELECT count(*) FROM (SELECT *, count(*) OVER (PARTITION BY server, dbid, instance_number, snap_id, statistic_no) AS v
                                FROM (SELECT DISTINCT * FROM sys_stats)) d
          WHERE v > 1 OR server IS NULL OR dbid IS NULL OR instance_number IS NULL OR snap_id IS NULL
             OR statistic_no IS NULL OR name IS NULL OR value IS NULL)
  UNION ALL
  SELECT 'sql_stats', (SELECT count(*) FROM sql_stats),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM sql_stats)),
         (SELECT count(*) FROM (SELECT *, count(*) OVER (PARTITION BY server, dbid, instance_number, snap_id, old_hash_value, address) AS v
                                FROM (SELECT DISTINCT * FROM sql_stats)) d
          WHERE v > 1 OR server IS NULL OR dbid IS NULL OR instance_number IS NULL OR snap_id IS NULL
             OR command_type IS NULL OR address IS NULL OR sql_id IS NULL OR old_hash_value IS NULL
             OR executions IS NULL OR sorts IS NULL OR fetches IS NULL OR loads IS NULL
             OR invalidations IS NULL OR parse_calls IS NULL OR disk_reads IS NULL
             OR direct_writes IS NULL OR buffer_gets IS NULL OR plsql_exec_time IS NULL
             OR java_exec_time IS NULL OR rows_processed IS NULL OR cpu_time IS NULL
             OR elapsed_time IS NULL)
  UNION ALL
  SELECT 'command_types', (SELECT count(*) FROM command_types),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM command_types)),
         (SELECT count(*) FROM (SELECT *, count(*) OVER (PARTITION BY action) AS v
                                FROM (SELECT DISTINCT * FROM command_types)) d
          WHERE v > 1 OR action IS NULL OR name IS NULL)
  UNION ALL
  SELECT 'sql_text_pieces', (SELECT count(*) FROM sql_text_pieces),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM sql_text_pieces)),
         (SELECT count(*) FROM (SELECT *, count(*) OVER (PARTITION BY server, sql_id, piece) AS v
                                FROM (SELECT DISTINCT * FROM sql_text_pieces)) d
          WHERE v > 1 OR server IS NULL OR sql_id IS NULL OR old_hash_value IS NULL OR piece IS NULL
             OR sql_text IS NULL OR command_type IS NULL OR last_snap_id IS NULL)
  UNION ALL
  SELECT 'plan_usage', (SELECT count(*) FROM plan_usage),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM plan_usage)),
         (SELECT count(*) FROM (SELECT *, count(*) OVER (PARTITION BY server, dbid, instance_number, snap_id, old_hash_value, plan_hash_value) AS v
                                FROM (SELECT DISTINCT * FROM plan_usage)) d
          WHERE v > 1 OR server IS NULL OR dbid IS NULL OR instance_number IS NULL OR snap_id IS NULL
             OR sql_id IS NULL OR old_hash_value IS NULL OR plan_hash_value IS NULL OR cost IS NULL)
  UNION ALL
  SELECT 'plan_lines', (SELECT count(*) FROM plan_lines),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM plan_lines)),
         (SELECT count(*) FROM (SELECT *, count(*) OVER (PARTITION BY server, plan_hash_value, id) AS v
                                FROM (SELECT DISTINCT * FROM plan_lines)) d
          WHERE v > 1 OR server IS NULL OR plan_hash_value IS NULL OR id IS NULL OR depth IS NULL
             OR position IS NULL OR operation IS NULL OR cardinality IS NULL OR bytes IS NULL
             OR snap_id IS NULL)
)
SELECT table_name, rows_read::BIGINT AS rows_read, (rows_read - distinct_rows)::BIGINT AS repeats_dropped,
       quarantined::BIGINT AS quarantined, (distinct_rows - quarantined)::BIGINT AS rows_stored
FROM t
