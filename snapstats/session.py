"""Session settings and the shared folder for materialised state."""

import uuid

from pyspark.sql import SparkSession


def build_session(master=None, app_name="snapstats", settings=None):
    """A SparkSession with the settings the reports are written for.

    The cluster's configuration decides the master, the number of shuffle partitions and
    everything else not named here; ``master`` and ``settings`` override it, for local runs.
    Adaptive execution re-plans joins and merges small shuffle partitions at run time; the
    session time zone is UTC so that wall-clock conversions are explicit.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    fixed = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    return builder.config(map=fixed | (settings or {})).getOrCreate()


def shared_dir(spark, purpose):
    """A new path for ``purpose`` in storage that the driver and all executors share.

    That is the folder in ``spark.checkpoint.dir``, else one in the session's warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
