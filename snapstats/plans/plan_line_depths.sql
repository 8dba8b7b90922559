-- Depth and root path of every plan line by walking parent links from each line.
WITH RECURSIVE l AS (SELECT DISTINCT ON (server, plan_hash_value, id) * FROM plan_lines),
walk AS (
  SELECT server, plan_hash_value, id AS line, id AS cur, parent_id, 0 AS steps,
         CAST(id AS VARCHAR) AS path, [id] AS seen, false AS broken
  FROM l
  UNION ALL
  SELECT w.server, w.plan_hash_value, w.line, p.id, p.parent_id, w.steps + 1,
         CAST(p.id AS VARCHAR) || '/' || w.path, list_append(w.seen, p.id),
         list_contains(w.seen, p.id)
  FROM walk w JOIN l p ON p.server = w.server AND p.plan_hash_value = w.plan_hash_value
                      AND p.id = w.parent_id
  WHERE NOT w.broken
), done AS (
  SELECT server, plan_hash_value, line, steps, path FROM walk
  WHERE parent_id IS NULL AND NOT broken
)
SELECT l.server, l.plan_hash_value, l.id, CAST(d.steps AS INTEGER) AS computed_depth, d.path,
       CASE WHEN d.steps IS NOT NULL THEN d.steps = l.depth END AS depth_matches
FROM l LEFT JOIN done d ON d.server = l.server AND d.plan_hash_value = l.plan_hash_value
                       AND d.line = l.id
