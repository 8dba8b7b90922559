-- Daily mean active sessions per server and wait class of the corrected load chart
-- (summed sessions over the server's chart times that day, rounded half away from
-- zero to hundredths), against the same weekday one week earlier. A class of that day
-- which is absent a week later has a mean of 0.
WITH chart AS (
  SELECT * FROM {{activity_by_class_corrected}} c
),
points AS (
  SELECT server, CAST(time AS DATE) AS day, count(DISTINCT time) AS points
  FROM chart
  GROUP BY server, CAST(time AS DATE)
),
sums AS (
  SELECT server, CAST(time AS DATE) AS day, wait_class,
         CAST(sum(sessions) * 100 AS HUGEINT) AS h
  FROM chart
  GROUP BY server, CAST(time AS DATE), wait_class
),
daily AS (
  SELECT s.server, s.day, s.wait_class,
         (sign(s.h) * ((2 * abs(s.h) + p.points) // (2 * p.points)) / 100)::DECIMAL(18,2) AS mean
  FROM sums s JOIN points p ON p.server = s.server AND p.day = s.day
),
either AS (
  SELECT server, day, wait_class FROM daily
  UNION
  SELECT server, day + 7, wait_class FROM daily
)
SELECT e.server, e.day, dayname(e.day) AS weekday, e.wait_class,
       coalesce(d.mean, 0)::DECIMAL(18,2) AS mean,
       CASE WHEN pp.server IS NOT NULL THEN coalesce(pr.mean, 0)::DECIMAL(18,2) END AS prior_mean,
       CASE WHEN pp.server IS NOT NULL
            THEN (coalesce(d.mean, 0) - coalesce(pr.mean, 0))::DECIMAL(18,2) END AS change
FROM either e
JOIN points p ON p.server = e.server AND p.day = e.day
LEFT JOIN daily d
  ON d.server = e.server AND d.wait_class = e.wait_class AND d.day = e.day
LEFT JOIN daily pr
  ON pr.server = e.server AND pr.wait_class = e.wait_class AND pr.day + 7 = e.day
LEFT JOIN points pp
  ON pp.server = e.server AND pp.day + 7 = e.day
