-- Drill-down header of the busiest statement: per server its row with the lowest
-- snap_id (ties: lowest old_hash_value, then NULL text_subset first).
WITH target AS (
  SELECT sql_id FROM sql_stats GROUP BY sql_id ORDER BY count(*) DESC, sql_id LIMIT 1
), rows AS (
  SELECT s.* FROM {{sql_summary}} s JOIN target USING (sql_id)
)
SELECT server, sql_id, old_hash_value, text_subset, snap_id
FROM (SELECT *, row_number() OVER (PARTITION BY server
                                   ORDER BY snap_id, old_hash_value, text_subset NULLS FIRST) AS rn
      FROM rows) r
WHERE rn = 1
