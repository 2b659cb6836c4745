"""Spark session settings and the shared working folder used by jobs that write.

Jobs that write (published tables, check history, staged-load targets, streaming
state) place their files under one shared folder. On a cluster that folder is the
one the cluster names in ``spark.checkpoint.dir``; it must be reachable from every
executor, so it is never a machine-local temporary folder. Only a local session for which
no such folder is configured (a laptop, a test) uses one in the machine's temporary folder.
"""

from __future__ import annotations

import getpass
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a local session; a cluster keeps its own values.
LOCAL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Starting points for a large cluster reading tens of terabytes. Input splits and
# shuffle partitions target a few hundred MB each so tasks fit executor memory;
# adaptive execution then merges small shuffle partitions and splits skewed ones
# (a third of all rows under one key is expected), and only converts a join to a
# broadcast when the measured side is below the threshold.
CLUSTER_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16000",
}


def build_session(
    app_name: str = "billflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    cluster: bool = False,
) -> SparkSession:
    """Return a session with UTC time, ANSI SQL and adaptive execution enabled.

    ``master`` is left to the launcher (``spark-submit`` or the cluster manager)
    unless given; a plain Python process then runs locally on all cores.
    ``cluster=True`` applies :data:`CLUSTER_CONF` instead of the local settings.
    The shuffle partition count is set only when given; otherwise the profile's
    value (or Spark's default, merged by adaptive execution) applies.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(CLUSTER_CONF if cluster else LOCAL_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for files that jobs write, the same for every session with the same settings.

    That is ``spark.checkpoint.dir``. When it is unset, a local session uses a folder of its user in the
    machine's temporary folder; on a cluster executors could not share that, so there it is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = os.path.join(tempfile.gettempdir(), f"billflow-{getpass.getuser()}")
        os.makedirs(root, exist_ok=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def lasting_dir(spark: SparkSession, purpose: str) -> str:
    """A folder that later sessions find again, for published tables and histories."""
    return f"{work_root(spark)}/{purpose}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the shared folder for one run of a job."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"
