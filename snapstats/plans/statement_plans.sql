-- Plans of the busiest statement.
SELECT server, last_active_time AS time, plan_hash_value, plan, plan_table_output
FROM {{sql_plan_view}} v
WHERE sql_id = (SELECT sql_id FROM sql_stats GROUP BY sql_id
                ORDER BY count(*) DESC, sql_id LIMIT 1)
