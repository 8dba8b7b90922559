-- Rows of the four stored relations per readable server over the whole history.
WITH r AS (
  SELECT server, 'system_events' AS table_name, count(*) AS rows FROM {{system_events}} a GROUP BY 1
  UNION ALL SELECT server, 'system_events_corrected', count(*) FROM {{system_events_corrected}} b GROUP BY 1
  UNION ALL SELECT server, 'sql_summary', count(*) FROM {{sql_summary}} c GROUP BY 1
  UNION ALL SELECT server, 'sql_summary_corrected', count(*) FROM {{sql_summary_corrected}} d GROUP BY 1
), names AS (
  SELECT * FROM (VALUES ('system_events'), ('system_events_corrected'), ('sql_summary'),
                        ('sql_summary_corrected')) n(table_name)
)
SELECT v.server, n.table_name, coalesce(r.rows, 0)::BIGINT AS rows
FROM servers v JOIN names n ON true
LEFT JOIN r ON r.server = v.server AND r.table_name = n.table_name
WHERE v.probe_error IS NULL
