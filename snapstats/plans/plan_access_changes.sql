WITH seen AS (
  SELECT server, dbid, instance_number, sql_id, snap_id,
         CASE WHEN count(DISTINCT plan_hash_value) = 1 THEN min(plan_hash_value) END AS plan
  FROM plan_usage GROUP BY ALL
), steps AS (
  SELECT *, lag(plan) OVER (PARTITION BY server, dbid, instance_number, sql_id ORDER BY snap_id) AS before
  FROM seen
), switches AS (
  SELECT server, sql_id, before AS old_plan, plan AS new_plan, count(*) AS switches
  FROM steps
  WHERE before <> plan
    AND EXISTS (FROM plan_lines l WHERE l.server = steps.server AND l.plan_hash_value = before)
    AND EXISTS (FROM plan_lines l WHERE l.server = steps.server AND l.plan_hash_value = plan)
  GROUP BY ALL
), lists AS (
  SELECT server, plan_hash_value, object_owner, object_name, string_agg(access, ', ' ORDER BY access) AS access
  FROM (SELECT DISTINCT server, plan_hash_value, object_owner, object_name,
               CASE WHEN options IS NULL THEN operation ELSE operation || ' ' || options END AS access
        FROM plan_lines)
  GROUP BY ALL
), objects AS (
  SELECT DISTINCT s.*, l.object_owner, l.object_name
  FROM switches s JOIN lists l ON l.server = s.server AND l.plan_hash_value IN (s.old_plan, s.new_plan)
)
SELECT o.server, o.sql_id, o.old_plan, o.new_plan, o.object_owner, o.object_name,
       a.access AS old_access, b.access AS new_access, o.switches
FROM objects o
LEFT JOIN lists a ON a.server = o.server AND a.plan_hash_value = o.old_plan
  AND a.object_owner IS NOT DISTINCT FROM o.object_owner AND a.object_name IS NOT DISTINCT FROM o.object_name
LEFT JOIN lists b ON b.server = o.server AND b.plan_hash_value = o.new_plan
  AND b.object_owner IS NOT DISTINCT FROM o.object_owner AND b.object_name IS NOT DISTINCT FROM o.object_name
WHERE a.access IS DISTINCT FROM b.access
