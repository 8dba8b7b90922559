-- Startups of the instance each server connects to, startup reduced to a date.
SELECT d.server, d.version, d.platform_name, d.instance_name, d.db_name, d.host_name,
       CAST(d.startup_time AS DATE) AS startup_time
FROM db_instances d
WHERE EXISTS (SELECT 1 FROM current_instances c
              WHERE c.server = d.server AND c.dbid = d.dbid
                AND c.instance_number = d.instance_number)
