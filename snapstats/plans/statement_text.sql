-- Text pieces of the busiest statement with their snapshot date.
SELECT server, last_snap_time AS time, piece, sql_text
FROM {{sql_text_view}} v
WHERE sql_id = (SELECT sql_id FROM sql_stats GROUP BY sql_id
                ORDER BY count(*) DESC, sql_id LIMIT 1)
