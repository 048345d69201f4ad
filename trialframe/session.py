"""Session construction and the shared work folder.

Jobs that write intermediate or final tables (epoch stores, ingested tables, stream
checkpoints) put them under the folder that the cluster names in ``spark.checkpoint.dir``.
That folder must be visible to every executor (HDFS, S3, a shared mount); a job never
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Modules that are shipped to Python workers refer to this one, so it goes with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_session(master: str | None = None, app_name: str = "trialframe",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling switched on.

    ``shuffle_partitions`` should be sized so that one shuffle partition stays around
    100-200 MB at the target data size; adaptive execution coalesces small ones.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Packed epochs are 4,000 doubles; keep Arrow batches small enough to stay in memory.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (also used for ``checkpoint()``).

    An unset setting is an error: a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not d and sc.getCheckpointDir():
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs that write tables need a shared folder")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def run_folder(spark: SparkSession, name: str, target: str | None = None) -> str:
    """``target`` if one is named, else a fresh folder for one run of one job under the shared folder."""
    return target or f"{shared_dir(spark)}/trialframe/{name}-{uuid.uuid4().hex[:12]}"
