-- Rows per registered server and allow-listed table, and the recorded read error.
WITH names AS (
  SELECT * FROM (VALUES ('db_instances'), ('snaps'), ('sys_events'), ('sys_stats'),
                        ('sql_stats'), ('sql_text_pieces'), ('plan_usage'), ('plan_lines')) n(t)
), counts AS (
  SELECT server, 'db_instances' AS t, count(*) AS n FROM db_instances GROUP BY 1
  UNION ALL SELECT server, 'snaps', count(*) FROM snaps GROUP BY 1
  UNION ALL SELECT server, 'sys_events', count(*) FROM sys_events GROUP BY 1
  UNION ALL SELECT server, 'sys_stats', count(*) FROM sys_stats GROUP BY 1
  UNION ALL SELECT server, 'sql_stats', count(*) FROM sql_stats GROUP BY 1
  UNION ALL SELECT server, 'sql_text_pieces', count(*) FROM sql_text_pieces GROUP BY 1
  UNION ALL SELECT server, 'plan_usage', count(*) FROM plan_usage GROUP BY 1
  UNION ALL SELECT server, 'plan_lines', count(*) FROM plan_lines GROUP BY 1
)
SELECT v.server, names.t AS table_name,
       CASE WHEN v.probe_error IS NULL THEN coalesce(c.n, 0) ELSE 0 END::BIGINT AS rows,
       coalesce(v.probe_error, '') AS error_message
FROM servers v JOIN names ON true LEFT JOIN counts c ON c.server = v.server AND c.t = names.t
