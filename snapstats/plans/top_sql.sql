-- Top 100 statements per server by summed elapsed time over the whole range.
WITH g AS (
  SELECT server, command_name, sql_id, old_hash_value, text_subset,
         sum(elapsed_time)::HUGEINT AS ela, sum(executions)::HUGEINT AS exe,
         sum(elapsed_s)::HUGEINT AS secs, sum(rows_processed)::HUGEINT AS rws,
         sum(buffer_gets)::HUGEINT AS gets, sum(disk_reads)::HUGEINT AS dsk,
         sum(fetches)::HUGEINT AS fch
  FROM {{sql_summary}} s
  WHERE executions > 0
  GROUP BY server, command_name, sql_id, old_hash_value, text_subset
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY server ORDER BY ela DESC, sql_id, old_hash_value,
                               command_name, text_subset NULLS FIRST) AS rn
  FROM g
)
SELECT server, command_name, sql_id, old_hash_value, text_subset, ela / 60000000.0 AS ela_min,
       exe::BIGINT AS exe,
       (sign(3600 * exe) * ((2 * abs(3600 * exe) + secs) // (2 * secs)))::BIGINT AS exe_per_hour,
       (sign(rws) * ((2 * abs(rws) + exe) // (2 * exe)))::BIGINT AS rows_per_exe,
       (sign(gets) * ((2 * abs(gets) + exe) // (2 * exe)))::BIGINT AS gets_per_exe,
       (sign(dsk) * ((2 * abs(dsk) + exe) // (2 * exe)))::BIGINT AS disk_per_exe,
       CASE WHEN fch > 0 THEN (sign(rws) * ((2 * abs(rws) + fch) // (2 * fch)))::BIGINT END
         AS rows_per_fetch,
       coalesce(text_subset, command_name, 'unknown') AS label
FROM ranked
WHERE rn <= 100
