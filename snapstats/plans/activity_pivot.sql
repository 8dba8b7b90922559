-- Load chart as a wide table, one column per known wait class.
SELECT server, time,
       max(CASE WHEN wait_class = 'CPU' THEN sessions END) AS aas_cpu,
       max(CASE WHEN wait_class = 'User I/O' THEN sessions END) AS aas_user_io,
       max(CASE WHEN wait_class = 'System I/O' THEN sessions END) AS aas_system_io,
       max(CASE WHEN wait_class = 'Commit' THEN sessions END) AS aas_commit,
       max(CASE WHEN wait_class = 'Concurrency' THEN sessions END) AS aas_concurrency,
       max(CASE WHEN wait_class = 'Application' THEN sessions END) AS aas_application,
       max(CASE WHEN wait_class = 'Configuration' THEN sessions END) AS aas_configuration,
       max(CASE WHEN wait_class = 'Network' THEN sessions END) AS aas_network,
       max(CASE WHEN wait_class = 'Other' THEN sessions END) AS aas_other,
       max(CASE WHEN wait_class = 'Cluster' THEN sessions END) AS aas_cluster,
       max(CASE WHEN wait_class = 'Administrative' THEN sessions END) AS aas_administrative,
       max(CASE WHEN wait_class = 'Scheduler' THEN sessions END) AS aas_scheduler,
       max(CASE WHEN wait_class = 'Queueing' THEN sessions END) AS aas_queueing
FROM {{activity_by_class}} a
GROUP BY server, time
