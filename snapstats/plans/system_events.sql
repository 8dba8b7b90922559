-- Active sessions per event as the monitoring source defines them: plain intervals,
-- deltas against the key's previous row, the 0.01 cut, and "Other DB time" equal
-- to the kept non-idle waits of the snapshot.  Times in UTC; a repeated local time
-- takes the earlier offset.
WITH snap AS (
  SELECT s.*, date_diff('second', lag(snap_time) OVER w, snap_time) AS elapsed_s
  FROM (SELECT DISTINCT server, dbid, instance_number, snap_id, snap_time FROM snaps) s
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
  FROM (SELECT DISTINCT * FROM sys_events) e JOIN event_names n ON n.event_id = e.event_id
  WINDOW w AS (PARTITION BY e.server, e.dbid, e.instance_number, e.event ORDER BY e.snap_id)
  UNION ALL
  SELECT server, dbid, instance_number, snap_id, NULL,
         CASE WHEN name = 'DB time' THEN 'DB time' ELSE 'CPU' END,
         (value - lag(value) OVER w) * 10000
  FROM (SELECT DISTINCT * FROM sys_stats WHERE name IN ('CPU used by this session', 'DB time')) s
  WINDOW w AS (PARTITION BY server, dbid, instance_number, name ORDER BY snap_id)
), kept AS (
  SELECT d.*, u.time, u.elapsed_s
  FROM deltas d JOIN utc u USING (server, dbid, instance_number, snap_id)
  WHERE u.elapsed_s > 0 AND d.us > 10000 * u.elapsed_s
), valued AS (
  SELECT *, CASE WHEN event = 'DB time'
                 THEN coalesce(sum(CASE WHEN wait_class <> 'Idle' THEN us END)
                               OVER (PARTITION BY server, dbid, instance_number, snap_id), 0)
                 ELSE us END::HUGEINT AS v
  FROM kept
)
SELECT server, time, elapsed_s, snap_id,
       ((sign(v) * ((2 * abs(v) + 10000 * elapsed_s) // (20000 * elapsed_s)))::DECIMAL(20,0)
         * 0.01)::DECIMAL(18,2) AS sessions,
       CASE WHEN wait_class = 'Idle' THEN 'Inactive' ELSE 'Active' END AS status,
       coalesce(wait_class, 'CPU') AS wait_class,
       CASE WHEN event = 'DB time' THEN 'Other DB time' ELSE event END AS event
FROM valued
