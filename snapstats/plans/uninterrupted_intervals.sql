-- Interval lengths, NULL when the preceding snapshot is not after this startup.
SELECT server, dbid, instance_number, snap_id, snap_time, startup_time,
       CASE WHEN lag(snap_time) OVER w > startup_time
            THEN date_diff('second', lag(snap_time) OVER w, snap_time) END AS elapsed_s
FROM (SELECT DISTINCT server, dbid, instance_number, snap_id, snap_time, startup_time
      FROM snaps) s
WINDOW w AS (PARTITION BY server, dbid, instance_number ORDER BY snap_id)
