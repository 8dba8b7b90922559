-- Full text per server, statement and snapshot date from distinct pieces in order.
SELECT server, sql_id, last_snap_time, string_agg(sql_text, '' ORDER BY piece) AS sql_text,
       CAST(length(string_agg(sql_text, '' ORDER BY piece)) AS INTEGER) AS length
FROM (SELECT DISTINCT server, sql_id, last_snap_time, piece, sql_text FROM {{sql_text_view}} v) d
GROUP BY server, sql_id, last_snap_time
