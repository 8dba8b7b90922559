-- One row per instance incarnation seen in the snapshots.
WITH s AS (SELECT DISTINCT server, dbid, instance_number, snap_id, snap_time, startup_time
           FROM snaps),
inc AS (
  SELECT server, dbid, instance_number, startup_time,
         min(snap_id) AS first_snap_id, max(snap_id) AS last_snap_id,
         arg_min(snap_time, snap_id) AS first_snap_time,
         arg_max(snap_time, snap_id) AS last_snap_time,
         count(DISTINCT snap_id) AS snapshots
  FROM s GROUP BY server, dbid, instance_number, startup_time
)
SELECT i.*, (SELECT max(p.startup_time) FROM inc p
             WHERE p.server = i.server AND p.dbid = i.dbid
               AND p.instance_number = i.instance_number
               AND p.startup_time < i.startup_time) AS previous_startup_time
FROM inc i
