-- Pieces joined to every snapshot row of the server with snap_id = last_snap_id.
SELECT p.server, p.sql_id, p.piece, p.sql_text, CAST(s.snap_time AS DATE) AS last_snap_time
FROM (SELECT DISTINCT * FROM sql_text_pieces) p
JOIN (SELECT DISTINCT server, dbid, instance_number, snap_id, snap_time FROM snaps) s
  ON s.server = p.server AND s.snap_id = p.last_snap_id
