-- After all input has arrived the maintained table equals the restart-safe deltas.
SELECT * FROM {{sql_summary_corrected}} s
