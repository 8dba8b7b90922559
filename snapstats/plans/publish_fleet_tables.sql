-- Publication report with no newly added servers.
SELECT server, '' AS message, probe_error IS NULL AS published FROM servers
