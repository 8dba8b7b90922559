-- Rows, exact repeats and rows without a snapshot, per export and server.
WITH keys AS (SELECT DISTINCT server, dbid, instance_number, snap_id FROM snaps),
parts AS (
  SELECT 'snaps' AS table_name, server, count(*) AS rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM snaps d WHERE d.server = x.server)) AS repeated_rows,
         0 AS orphan_rows
  FROM snaps x GROUP BY server
  UNION ALL
  SELECT 'sys_events', server, count(*),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sys_events d WHERE d.server = x.server)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM sys_events d WHERE d.server = x.server) o
          WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.server = o.server AND k.dbid = o.dbid
                            AND k.instance_number = o.instance_number AND k.snap_id = o.snap_id))
  FROM sys_events x GROUP BY server
  UNION ALL
  SELECT 'sys_stats', server, count(*),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sys_stats d WHERE d.server = x.server)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM sys_stats d WHERE d.server = x.server) o
          WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.server = o.server AND k.dbid = o.dbid
                            AND k.instance_number = o.instance_number AND k.snap_id = o.snap_id))
  FROM sys_stats x GROUP BY server
  UNION ALL
  SELECT 'sql_stats', server, count(*),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sql_stats d WHERE d.server = x.server)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM sql_stats d WHERE d.server = x.server) o
          WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.server = o.server AND k.dbid = o.dbid
                            AND k.instance_number = o.instance_number AND k.snap_id = o.snap_id))
  FROM sql_stats x GROUP BY server
  UNION ALL
  SELECT 'plan_usage', server, count(*),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plan_usage d WHERE d.server = x.server)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM plan_usage d WHERE d.server = x.server) o
          WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.server = o.server AND k.dbid = o.dbid
                            AND k.instance_number = o.instance_number AND k.snap_id = o.snap_id))
  FROM plan_usage x GROUP BY server
)
SELECT table_name, server, rows::BIGINT AS rows, repeated_rows::BIGINT AS repeated_rows,
       orphan_rows::BIGINT AS orphan_rows
FROM parts
