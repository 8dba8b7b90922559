-- DB time, CPU, non-idle waits and the residual per uninterrupted snapshot; deltas
-- against the immediately preceding snapshot of the same incarnation, absent = 0.
WITH s AS (
  SELECT x.*, lag(snap_id) OVER w AS prev_snap_id, lag(startup_time) OVER w AS prev_startup,
         CASE WHEN lag(snap_time) OVER w > startup_time
              THEN date_diff('second', lag(snap_time) OVER w, snap_time) END AS elapsed_s
  FROM (SELECT DISTINCT server, dbid, instance_number, snap_id, snap_time, startup_time FROM snaps) x
  WINDOW w AS (PARTITION BY server, dbid, instance_number ORDER BY snap_id)
), st AS (SELECT DISTINCT * FROM sys_stats WHERE name IN ('DB time', 'CPU used by this session')),
ev AS (SELECT DISTINCT e.* FROM sys_events e JOIN event_names n USING (event_id)
       WHERE n.wait_class <> 'Idle'),
sd AS (
  SELECT s.server, s.dbid, s.instance_number, s.snap_id,
         sum(CASE WHEN c.name = 'DB time' THEN c.value - p.value END) AS db_cs,
         sum(CASE WHEN c.name <> 'DB time' THEN c.value - p.value END) AS cpu_cs
  FROM s JOIN st c ON c.server = s.server AND c.dbid = s.dbid
                   AND c.instance_number = s.instance_number AND c.snap_id = s.snap_id
         JOIN st p ON p.server = s.server AND p.dbid = s.dbid
                   AND p.instance_number = s.instance_number AND p.snap_id = s.prev_snap_id
                   AND p.name = c.name
  WHERE s.prev_startup = s.startup_time
  GROUP BY ALL
), wd AS (
  SELECT s.server, s.dbid, s.instance_number, s.snap_id,
         sum(c.time_waited_micro - p.time_waited_micro) AS wait_us
  FROM s JOIN ev c ON c.server = s.server AND c.dbid = s.dbid
                   AND c.instance_number = s.instance_number AND c.snap_id = s.snap_id
         JOIN ev p ON p.server = s.server AND p.dbid = s.dbid
                   AND p.instance_number = s.instance_number AND p.snap_id = s.prev_snap_id
                   AND p.event_id = c.event_id
  WHERE s.prev_startup = s.startup_time
  GROUP BY ALL
), j AS (
  SELECT s.server, s.dbid, s.instance_number, s.snap_id, s.elapsed_s,
         coalesce(sd.db_cs, 0)::HUGEINT AS db_cs, coalesce(sd.cpu_cs, 0)::HUGEINT AS cpu_cs,
         coalesce(wd.wait_us, 0)::HUGEINT AS wait_us
  FROM s LEFT JOIN sd USING (server, dbid, instance_number, snap_id)
         LEFT JOIN wd USING (server, dbid, instance_number, snap_id)
  WHERE s.elapsed_s > 0
)
SELECT server, dbid, instance_number, snap_id, elapsed_s,
       (db_cs::DECIMAL(24,0) * 0.01)::DECIMAL(24,6) AS db_time_s,
       (cpu_cs::DECIMAL(24,0) * 0.01)::DECIMAL(24,6) AS cpu_s,
       (wait_us::DECIMAL(24,0) * 0.000001)::DECIMAL(24,6) AS wait_s,
       ((db_cs * 10000 - cpu_cs * 10000 - wait_us)::DECIMAL(24,0) * 0.000001)::DECIMAL(24,6) AS other_s,
       ((sign(db_cs) * ((2 * abs(db_cs) + elapsed_s) // (2 * elapsed_s)))::DECIMAL(20,0)
         * 0.01)::DECIMAL(18,2) AS aas
FROM j
