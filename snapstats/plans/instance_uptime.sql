-- Uptime in days between startup dates of the connected instance, the last one up
-- to the latest snapshot time of the fleet.
WITH d AS (
  SELECT server, CAST(CAST(startup_time AS DATE) AS TIMESTAMP) AS time
  FROM db_instances x
  WHERE EXISTS (SELECT 1 FROM current_instances c WHERE c.server = x.server
                AND c.dbid = x.dbid AND c.instance_number = x.instance_number)
)
SELECT server, time,
       date_diff('second', time, coalesce(lead(time) OVER (PARTITION BY server ORDER BY time),
                                          (SELECT max(snap_time) FROM snaps))) / 86400.0
         AS uptime_days
FROM d
