-- Counter events whose id is missing from the event lookup.
SELECT server, event_id, min(event) AS event, count(*) AS rows,
       min(snap_id) AS first_snap_id, max(snap_id) AS last_snap_id
FROM (SELECT DISTINCT * FROM sys_events) e
WHERE NOT EXISTS (SELECT 1 FROM event_names n WHERE n.event_id = e.event_id)
GROUP BY server, event_id
