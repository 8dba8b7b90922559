-- Load chart over the whole history: summed sessions per server, time and class.
SELECT server, time, wait_class, sum(sessions)::DECIMAL(18,2) AS sessions
FROM {{system_events}} se
WHERE wait_class <> 'Idle'
GROUP BY server, time, wait_class
