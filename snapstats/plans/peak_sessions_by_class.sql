-- Points, peak and mean sessions per server and class.
SELECT server, wait_class, count(*) AS points, max(sessions) AS peak,
       avg(sessions)::DOUBLE AS mean
FROM {{activity_by_class}} a GROUP BY server, wait_class
