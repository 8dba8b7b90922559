-- Pieces joined to one row per (server, snap_id) carrying its latest snapshot time.
SELECT p.server, p.sql_id, p.piece, p.sql_text, s.last_snap_time
FROM (SELECT DISTINCT * FROM sql_text_pieces) p
JOIN (SELECT server, snap_id, max(snap_time) AS last_snap_time FROM snaps GROUP BY ALL) s
  ON s.server = p.server AND s.snap_id = p.last_snap_id
