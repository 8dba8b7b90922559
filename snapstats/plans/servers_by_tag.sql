-- Servers whose version or platform equals the lowest version of the fleet.
WITH a AS (SELECT * FROM {{available_servers}} x)
SELECT DISTINCT name AS server FROM a
WHERE version = (SELECT min(version) FROM a) OR platform = (SELECT min(version) FROM a)
