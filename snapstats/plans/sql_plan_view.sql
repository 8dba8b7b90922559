-- Plans used per statement with last-use date and rendered text.
SELECT u.server, u.sql_id, u.plan_hash_value, NULL::VARCHAR AS plan_table_output,
       CAST(u.last_active_time AS DATE) AS last_active_time, r.plan
FROM {{plan_last_active}} u LEFT JOIN {{render_plans}} r USING (server, plan_hash_value)
