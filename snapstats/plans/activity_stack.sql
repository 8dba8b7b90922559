-- Stacked band edges, classes in binary name order within each point.
SELECT server, time, wait_class,
       coalesce(sum(sessions) OVER w, 0)::DECIMAL(28,2) AS lower,
       (coalesce(sum(sessions) OVER w, 0) + sessions)::DECIMAL(28,2) AS upper
FROM {{activity_by_class}} a
WINDOW w AS (PARTITION BY server, time ORDER BY wait_class COLLATE "binary"
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
