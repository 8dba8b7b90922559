-- Seconds since the instance's preceding snapshot, over distinct snapshots.
SELECT server, dbid, instance_number, snap_id, snap_time,
       date_diff('second', lag(snap_time) OVER w, snap_time) AS elapsed_s
FROM (SELECT DISTINCT server, dbid, instance_number, snap_id, snap_time FROM snaps) s
WINDOW w AS (PARTITION BY server, dbid, instance_number ORDER BY snap_id)
