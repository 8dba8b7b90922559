-- Mean sessions per class inside and outside 08:00-18:00 in the server's zone.
SELECT a.server, a.wait_class,
       CAST(timezone(v.time_zone, timezone('UTC', a.time)) AS TIME) >= TIME '08:00:00'
         AND CAST(timezone(v.time_zone, timezone('UTC', a.time)) AS TIME) < TIME '18:00:00'
         AS in_business_hours,
       count(*) AS points, avg(sessions)::DOUBLE AS mean_sessions
FROM {{activity_by_class}} a JOIN servers v USING (server)
GROUP BY ALL
