"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job in this library relies on: UTC day boundaries for metering,
# adaptive execution for runtime coalescing and skew splitting.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "foodcomp", driver_memory: str = "16g",
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's base settings.

    In local mode the driver JVM runs every task, so its heap is the memory
    knob; on a cluster, executor memory is configured by the deployment."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    Streaming jobs and lineage cuts keep their state below this folder, so it
    must be on storage every executor can reach. Raises when it is unset.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return ``spark.checkpoint.dir``, setting it only when it is unset.

    Without a ``fallback``, a fresh folder is created only for a local-mode
    session (one machine, so local disk is shared by every task); a cluster
    session without the setting is an error, never a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        if fallback is None:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
            fallback = tempfile.mkdtemp(prefix="foodcomp-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", fallback)
        value = fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")
