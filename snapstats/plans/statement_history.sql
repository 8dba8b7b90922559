-- Per-interval history of the busiest statement over the whole range.
WITH target AS (
  SELECT sql_id FROM sql_stats GROUP BY sql_id ORDER BY count(*) DESC, sql_id LIMIT 1
)
SELECT server, time, executions, rows_processed, buffer_gets, disk_reads, fetches
FROM {{sql_summary}} s JOIN target USING (sql_id)
