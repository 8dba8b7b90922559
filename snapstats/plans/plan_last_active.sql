-- Latest use of each plan by each statement.
SELECT server, sql_id, plan_hash_value, max(last_active_time) AS last_active_time
FROM plan_usage GROUP BY server, sql_id, plan_hash_value
