-- Statements whose full text contains 'select' ignoring case, with occurrence counts.
WITH t AS (
  SELECT server, sql_id, lower(string_agg(sql_text, '' ORDER BY piece)) AS txt
  FROM (SELECT DISTINCT ON (server, sql_id, piece) server, sql_id, piece, sql_text
        FROM sql_text_pieces) p
  GROUP BY server, sql_id
)
SELECT server, sql_id,
       CAST((length(txt) - length(replace(txt, 'select', ''))) / length('select') AS INTEGER)
         AS matches
FROM t WHERE contains(txt, 'select')
