-- Load chart over the corrected session figures, whole history.
SELECT server, time, wait_class, sum(sessions)::DECIMAL(18,2) AS sessions
FROM {{system_events_corrected}} se
WHERE wait_class <> 'Idle'
GROUP BY server, time, wait_class
