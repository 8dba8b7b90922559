-- Wait deltas per known event against the key's previous row by snap_id.
SELECT e.server, e.dbid, e.instance_number, e.snap_id, e.event, n.wait_class,
       e.total_waits - lag(e.total_waits) OVER w AS waits_delta,
       e.time_waited_micro - lag(e.time_waited_micro) OVER w AS waited_us_delta
FROM (SELECT DISTINCT * FROM sys_events) e
JOIN event_names n ON n.event_id = e.event_id
WINDOW w AS (PARTITION BY e.server, e.dbid, e.instance_number, e.event ORDER BY e.snap_id)
