-- Waits (seconds) and CPU / DB time statistics (centiseconds to seconds) in one relation.
SELECT e.server, e.dbid, e.instance_number, e.snap_id, n.wait_class, e.event,
       ((e.time_waited_micro - lag(e.time_waited_micro) OVER w)::DECIMAL(24,0)
         * 0.000001)::DECIMAL(24,6) AS time_waited_s,
       e.total_waits
FROM (SELECT DISTINCT * FROM sys_events) e
JOIN event_names n ON n.event_id = e.event_id
WINDOW w AS (PARTITION BY e.server, e.dbid, e.instance_number, e.event ORDER BY e.snap_id)
UNION ALL
SELECT server, dbid, instance_number, snap_id, NULL::VARCHAR,
       CASE WHEN name = 'DB time' THEN 'DB time' ELSE 'CPU' END,
       ((value - lag(value) OVER w)::DECIMAL(24,0) * 0.01)::DECIMAL(24,6),
       NULL::BIGINT
FROM (SELECT DISTINCT * FROM sys_stats
      WHERE name IN ('CPU used by this session', 'DB time')) s
WINDOW w AS (PARTITION BY server, dbid, instance_number, name ORDER BY snap_id)
