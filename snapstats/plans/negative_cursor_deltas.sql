-- Cursor captures whose cumulative executions fell below the previous capture of the
-- same cursor within one incarnation.
WITH c AS (
  SELECT x.*, s.startup_time
  FROM (SELECT DISTINCT * FROM sql_stats) x
  JOIN (SELECT DISTINCT server, dbid, instance_number, snap_id, startup_time FROM snaps) s
    USING (server, dbid, instance_number, snap_id)
), d AS (
  SELECT *, lag(executions) OVER (PARTITION BY server, dbid, instance_number, old_hash_value,
                                   text_subset, address, sql_id, startup_time
                                   ORDER BY snap_id) AS previous_executions
  FROM c
)
SELECT server, dbid, instance_number, sql_id, old_hash_value, address, snap_id, executions,
       previous_executions
FROM d WHERE executions < previous_executions
