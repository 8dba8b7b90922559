-- Uninterrupted intervals longer than 1.5 x the instance's lower median interval.
WITH iv AS (SELECT * FROM {{uninterrupted_intervals}} u WHERE elapsed_s IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY server, dbid, instance_number ORDER BY elapsed_s) AS pos,
         count(*) OVER (PARTITION BY server, dbid, instance_number) AS n
  FROM iv
), med AS (
  SELECT server, dbid, instance_number, elapsed_s AS median_s FROM ranked
  WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)
)
SELECT iv.server, iv.dbid, iv.instance_number, iv.snap_id, iv.elapsed_s, m.median_s,
       CAST((2 * iv.elapsed_s + m.median_s) // (2 * m.median_s) - 1 AS BIGINT) AS missed
FROM iv JOIN med m USING (server, dbid, instance_number)
WHERE 2 * iv.elapsed_s > 3 * m.median_s
