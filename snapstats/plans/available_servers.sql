-- One row per registered server: latest startup over all its instances (ties: lowest
-- instance_number) for readable servers; NULL attributes and the message otherwise.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY server ORDER BY startup_time DESC,
                                 instance_number) AS rn
    FROM db_instances) d
  WHERE rn = 1
)
SELECT v.server AS name,
       CASE WHEN v.probe_error IS NULL THEN l.version END AS version,
       CASE WHEN v.probe_error IS NULL THEN l.platform_name END AS platform,
       CASE WHEN v.probe_error IS NULL THEN l.instance_name END AS instance_name,
       CASE WHEN v.probe_error IS NULL THEN l.db_name END AS db_name,
       CASE WHEN v.probe_error IS NULL THEN l.host_name END AS host_name,
       CASE WHEN v.probe_error IS NULL THEN CAST(l.startup_time AS DATE) END AS startup_time,
       coalesce(v.probe_error, '') AS error_message
FROM servers v LEFT JOIN latest l USING (server)
