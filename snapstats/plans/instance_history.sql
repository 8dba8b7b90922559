-- Every startup of every instance at full precision.
SELECT server, startup_time AS time, db_name, host_name, platform_name, instance_name, version
FROM db_instances
