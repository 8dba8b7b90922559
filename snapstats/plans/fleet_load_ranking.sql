-- Servers ranked by mean total corrected sessions per point, with the peak.
WITH t AS (SELECT server, time, sum(sessions) AS total
           FROM {{activity_by_class_corrected}} a GROUP BY server, time),
s AS (SELECT server, count(*) AS points, avg(total)::DOUBLE AS avg_active,
             max(total)::DECIMAL(28,2) AS peak_active FROM t GROUP BY server)
SELECT *, CAST(rank() OVER (ORDER BY avg_active DESC) AS INTEGER) AS rank FROM s
