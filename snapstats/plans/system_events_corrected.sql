-- Active sessions per event with deltas inside one incarnation, uninterrupted
-- intervals, and the DB time residual (DB time - non-idle waits - CPU) cut like
-- every other row.
WITH snap AS (
  SELECT s.*, CASE WHEN lag(snap_time) OVER w > startup_time
                   THEN date_diff('second', lag(snap_time) OVER w, snap_time) END AS elapsed_s
  FROM (SELECT DISTINCT server, dbid, instance_number, snap_id, snap_time, startup_time
        FROM snaps) s
  WINDOW w AS (PARTITION BY server, dbid, instance_number ORDER BY snap_id)
), zoned AS (
  SELECT snap.*, timezone('UTC', timezone(v.time_zone, snap_time)) AS later_utc, v.time_zone
  FROM snap JOIN servers v USING (server)
), utc AS (
  SELECT *, CASE WHEN timezone(time_zone, timezone('UTC', later_utc - INTERVAL 1 HOUR)) = snap_time
                 THEN later_utc - INTERVAL 1 HOUR ELSE later_utc END AS time
  FROM zoned
), deltas AS (
  SELECT e.server, e.dbid, e.instance_number, e.snap_id, n.wait_class, e.event,
         e.time_waited_micro - lag(e.time_waited_micro) OVER w AS us
  FROM (SELECT DISTINCT * FROM sys_events) e
  JOIN event_names n ON n.event_id = e.event_id
  JOIN utc u ON u.server = e.server AND u.dbid = e.dbid
            AND u.instance_number = e.instance_number AND u.snap_id = e.snap_id
  WINDOW w AS (PARTITION BY e.server, e.dbid, e.instance_number, e.event, u.startup_time
               ORDER BY e.snap_id)
  UNION ALL
  SELECT s.server, s.dbid, s.instance_number, s.snap_id, NULL,
         CASE WHEN s.name = 'DB time' THEN 'DB time' ELSE 'CPU' END,
         (s.value - lag(s.value) OVER w) * 10000
  FROM (SELECT DISTINCT * FROM sys_stats WHERE name IN ('CPU used by this session', 'DB time')) s
  JOIN utc u ON u.server = s.server AND u.dbid = s.dbid
            AND u.instance_number = s.instance_number AND u.snap_id = s.snap_id
  WINDOW w AS (PARTITION BY s.server, s.dbid, s.instance_number, s.name, u.startup_time
               ORDER BY s.snap_id)
), valued AS (
  SELECT d.*, u.time, u.elapsed_s,
         CASE WHEN d.event = 'DB time'
              THEN d.us - coalesce(sum(CASE WHEN d.wait_class <> 'Idle' OR d.event = 'CPU'
                                            THEN d.us END)
                       OVER (PARTITION BY d.server, d.dbid, d.instance_number, d.snap_id), 0)
              ELSE d.us END::HUGEINT AS v
  FROM deltas d JOIN utc u USING (server, dbid, instance_number, snap_id)
)
SELECT server, time, elapsed_s, snap_id,
       ((sign(v) * ((2 * abs(v) + 10000 * elapsed_s) // (20000 * elapsed_s)))::DECIMAL(20,0)
         * 0.01)::DECIMAL(18,2) AS sessions,
       CASE WHEN wait_class = 'Idle' THEN 'Inactive' ELSE 'Active' END AS status,
       coalesce(wait_class, 'CPU') AS wait_class,
       CASE WHEN event = 'DB time' THEN 'Other DB time' ELSE event END AS event
FROM valued
WHERE elapsed_s > 0 AND v > 10000 * elapsed_s
