-- Latest snapshot per instance and its lag behind the fleet's latest snapshot time
-- read as UTC.
WITH last AS (
  SELECT server, dbid, instance_number, max(snap_id) AS last_snap_id,
         arg_max(snap_time, snap_id) AS last_snap_time
  FROM (SELECT DISTINCT * FROM snaps) s GROUP BY ALL
), z AS (
  SELECT l.*, v.time_zone, timezone('UTC', timezone(v.time_zone, last_snap_time)) AS later_utc
  FROM last l JOIN servers v USING (server)
), u AS (
  SELECT *, CASE WHEN timezone(time_zone, timezone('UTC', later_utc - INTERVAL 1 HOUR))
                      = last_snap_time
                 THEN later_utc - INTERVAL 1 HOUR ELSE later_utc END AS last_snap_utc
  FROM z
)
SELECT server, dbid, instance_number, last_snap_id, last_snap_time, last_snap_utc,
       date_diff('second', last_snap_utc, (SELECT max(snap_time) FROM snaps)) / 60.0 AS lag_minutes
FROM u
