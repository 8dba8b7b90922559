-- Number of thresholds at or below each top statement's rate and rows per execution.
SELECT server, command_name, sql_id, old_hash_value, text_subset,
       CASE WHEN exe_per_hour IS NOT NULL THEN
         (exe_per_hour >= 60)::INT + (exe_per_hour >= 3600)::INT + (exe_per_hour >= 36000)::INT
         + (exe_per_hour >= 360000)::INT END AS exe_per_hour_band,
       CASE WHEN rows_per_exe IS NOT NULL THEN
         (rows_per_exe >= 1)::INT + (rows_per_exe >= 50)::INT + (rows_per_exe >= 100)::INT
       END AS rows_per_exe_band
FROM {{top_sql}} t
