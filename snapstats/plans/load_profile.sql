-- Per-second rate of each statistic against the immediately preceding snapshot of the
-- same incarnation, over uninterrupted intervals.
WITH s AS (
  SELECT x.*, lag(snap_id) OVER w AS prev_snap_id, lag(startup_time) OVER w AS prev_startup,
         CASE WHEN lag(snap_time) OVER w > startup_time
              THEN date_diff('second', lag(snap_time) OVER w, snap_time) END AS elapsed_s
  FROM (SELECT DISTINCT server, dbid, instance_number, snap_id, snap_time, startup_time FROM snaps) x
  WINDOW w AS (PARTITION BY server, dbid, instance_number ORDER BY snap_id)
), st AS (SELECT DISTINCT * FROM sys_stats)
SELECT c.server, c.dbid, c.instance_number, c.snap_id, c.name,
       CAST(c.value - p.value AS DOUBLE) / s.elapsed_s AS per_second
FROM st c
JOIN s ON s.server = c.server AND s.dbid = c.dbid AND s.instance_number = c.instance_number
      AND s.snap_id = c.snap_id
JOIN st p ON p.server = c.server AND p.dbid = c.dbid AND p.instance_number = c.instance_number
         AND p.snap_id = s.prev_snap_id AND p.name = c.name
WHERE s.elapsed_s > 0 AND s.prev_startup = s.startup_time
