-- Legacy load relation: snapshots matched to their startup first, intervals between
-- matched snapshots, the source's cut and DB time rule, local time.
WITH snap AS (
  SELECT s.*, date_diff('second', lag(snap_time) OVER w, snap_time) AS elapsed_s
  FROM (SELECT DISTINCT x.server, x.dbid, x.instance_number, x.snap_id, x.snap_time,
               i.db_name, i.host_name
        FROM snaps x JOIN (SELECT DISTINCT server, dbid, instance_number, startup_time,
                                  db_name, host_name FROM db_instances) i
          USING (server, dbid, instance_number, startup_time)) s
  WINDOW w AS (PARTITION BY server, dbid, instance_number ORDER BY snap_id)
), deltas AS (
  SELECT e.server, e.dbid, e.instance_number, e.snap_id, n.wait_class, e.event,
         e.time_waited_micro - lag(e.time_waited_micro) OVER w AS us
  FROM (SELECT DISTINCT * FROM sys_events) e JOIN event_names n ON n.event_id = e.event_id
  WINDOW w AS (PARTITION BY e.server, e.dbid, e.instance_number, e.event ORDER BY e.snap_id)
  UNION ALL
  SELECT server, dbid, instance_number, snap_id, NULL,
         CASE WHEN name = 'DB time' THEN 'DB time' ELSE 'CPU' END,
         (value - lag(value) OVER w) * 10000
  FROM (SELECT DISTINCT * FROM sys_stats WHERE name IN ('CPU used by this session', 'DB time')) s
  WINDOW w AS (PARTITION BY server, dbid, instance_number, name ORDER BY snap_id)
), kept AS (
  SELECT d.*, u.snap_time, u.elapsed_s, u.db_name, u.host_name
  FROM deltas d JOIN snap u USING (server, dbid, instance_number, snap_id)
  WHERE u.elapsed_s > 0 AND d.us > 10000 * u.elapsed_s
), valued AS (
  SELECT *, CASE WHEN event = 'DB time'
                 THEN coalesce(sum(CASE WHEN wait_class <> 'Idle' THEN us END)
                               OVER (PARTITION BY server, dbid, instance_number, snap_id), 0)
                 ELSE us END::HUGEINT AS v
  FROM kept
)
SELECT server, snap_time AS time, db_name, host_name,
       ((sign(v) * ((2 * abs(v) + 10000 * elapsed_s) // (20000 * elapsed_s)))::DECIMAL(20,0)
         * 0.01)::DECIMAL(18,2) AS sessions,
       CASE WHEN wait_class = 'Idle' THEN 'Inactive' ELSE 'Active' END AS status,
       coalesce(wait_class, 'CPU') AS wait_class,
       CASE WHEN event = 'DB time' THEN 'Other DB time' ELSE event END AS event
FROM valued
