-- Indented plan text: two spaces per depth, then the non-NULL parts, lines by id.
SELECT server, plan_hash_value,
       string_agg(repeat('  ', depth) || concat_ws(' ', operation, options, object_name,
                                                   '(cost=' || cost || ')'),
                  chr(10) ORDER BY id) AS plan,
       CAST(count(*) AS INTEGER) AS lines
FROM (SELECT DISTINCT ON (server, plan_hash_value, id) * FROM plan_lines) l
GROUP BY server, plan_hash_value
