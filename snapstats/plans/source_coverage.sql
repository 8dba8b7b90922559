-- Servers with at least one row, per per-server table.
SELECT DISTINCT server, 'db_instances' AS table_name FROM db_instances
UNION ALL SELECT DISTINCT server, 'current_instances' FROM current_instances
UNION ALL SELECT DISTINCT server, 'snaps' FROM snaps
UNION ALL SELECT DISTINCT server, 'sys_events' FROM sys_events
UNION ALL SELECT DISTINCT server, 'sys_stats' FROM sys_stats
UNION ALL SELECT DISTINCT server, 'sql_stats' FROM sql_stats
UNION ALL SELECT DISTINCT server, 'sql_text_pieces' FROM sql_text_pieces
UNION ALL SELECT DISTINCT server, 'plan_usage' FROM plan_usage
UNION ALL SELECT DISTINCT server, 'plan_lines' FROM plan_lines
