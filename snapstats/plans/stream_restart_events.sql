-- One row per incarnation with its lowest snap_id and that snapshot's time.
SELECT server, dbid, instance_number, startup_time, min(snap_id) AS first_snap_id,
       arg_min(snap_time, snap_id) AS first_snap_time
FROM (SELECT DISTINCT * FROM snaps) s
GROUP BY server, dbid, instance_number, startup_time
