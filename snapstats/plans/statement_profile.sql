-- Profile of the busiest statement on every readable server; NULL metrics where it
-- did not run.  Ratios of sums rounded half away from zero.
WITH target AS (
  SELECT sql_id FROM sql_stats GROUP BY sql_id ORDER BY count(*) DESC, sql_id LIMIT 1
), g AS (
  SELECT server, sum(elapsed_time)::HUGEINT AS ela, sum(executions)::HUGEINT AS exe,
         sum(elapsed_s)::HUGEINT AS secs, sum(rows_processed)::HUGEINT AS rws,
         sum(buffer_gets)::HUGEINT AS gets, sum(disk_reads)::HUGEINT AS dsk,
         sum(fetches)::HUGEINT AS fch
  FROM {{sql_summary}} s JOIN target USING (sql_id)
  WHERE executions > 0
  GROUP BY server
)
SELECT v.server, ela / 1000.0 AS ela_ms, exe::BIGINT AS exe,
       (sign(3600 * exe) * ((2 * abs(3600 * exe) + secs) // (2 * secs)))::BIGINT AS exe_per_hour,
       (sign(rws) * ((2 * abs(rws) + exe) // (2 * exe)))::BIGINT AS rows_per_exe,
       (sign(gets) * ((2 * abs(gets) + exe) // (2 * exe)))::BIGINT AS gets_per_exe,
       (sign(dsk) * ((2 * abs(dsk) + exe) // (2 * exe)))::BIGINT AS disk_per_exe,
       CASE WHEN fch > 0 THEN (sign(rws) * ((2 * abs(rws) + fch) // (2 * fch)))::BIGINT END
         AS rows_per_fetch
FROM servers v LEFT JOIN g USING (server)
WHERE v.probe_error IS NULL
