-- Statements with two or more plans, per plan its first and last use.
WITH u AS (SELECT DISTINCT * FROM plan_usage),
per AS (
  SELECT server, sql_id, plan_hash_value, min(snap_id) AS first_snap_id,
         max(snap_id) AS last_snap_id,
         count(DISTINCT (dbid, instance_number, snap_id)) AS uses
  FROM u GROUP BY ALL
)
SELECT *, 
       count(*) OVER (PARTITION BY server, sql_id) AS plans,
       last_snap_id = max(last_snap_id) OVER (PARTITION BY server, sql_id) AS is_latest
FROM per
QUALIFY count(*) OVER (PARTITION BY server, sql_id) >= 2
