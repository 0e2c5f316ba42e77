"""Session settings and the shared work folder.

The jobs never build their own session; callers pass one in. These helpers
give the settings the jobs are tuned for and locate the shared folder where
stores, quarantine and audit tables are written.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

# Settings the jobs assume: UTC clock, adaptive execution with skew handling
# (one patient may own a large share of admissions and uploads), Arrow for
# the few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # No Python call-site capture per column expression: plans build faster.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def cluster_conf(input_bytes: int, executor_cores_total: int,
                 target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict:
    """Settings for a cluster run over ``input_bytes`` of input.

    The initial shuffle width gives each post-shuffle task about one target
    partition of the input, and at least two waves of the cluster's cores. Adaptive execution
    then coalesces small partitions and splits skewed ones at the target
    size, so tasks fit executor memory and spill rarely.
    """
    wanted = -(-int(input_bytes) // target_partition_bytes)
    width = max(2 * executor_cores_total, wanted)
    conf = dict(RECOMMENDED_CONF)
    conf.update({
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(8 * 1024 * 1024),
    })
    conf.pop("spark.ui.showConsoleProgress", None)
    return conf


def build_session(master: str = "local[*]", app_name: str = "wardline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with RECOMMENDED_CONF, for scripts and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def together(*jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs side by side, each submitted from its own thread; their results in order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [done.result() for done in [pool.submit(job) for job in jobs]]


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    Set spark.checkpoint.dir to a folder every executor can reach. A session
    without one uses a folder in its warehouse, which executors share as well.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/wardline-work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run's outputs."""
    import uuid

    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
