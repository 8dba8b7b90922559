-- Distinct versions, then distinct platforms, of the availability rows.
SELECT DISTINCT 'version' AS kind, version AS tag FROM {{available_servers}} a
UNION ALL
SELECT DISTINCT 'platform' AS kind, platform AS tag FROM {{available_servers}} b
