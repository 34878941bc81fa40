"""An exactly-once table sink for ``foreachBatch``.

Each micro-batch writes its outputs into a fresh ``attempt=<id>`` folder of
every output table, then appends ``(batch_id, attempt)`` to the sink's
commit log. Readers keep, per batch id, only the first committed attempt. A
batch that is replayed after a crash (same batch id, same input rows, as the
stream checkpoint guarantees) either finds its id already committed and
skips, or writes a new attempt whose commit supersedes nothing; leftovers of
a crashed attempt are never committed and never read. Nothing is deleted or
overwritten, so the sink tolerates executor and driver loss at any point.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def _read(spark: SparkSession, base: str, path: str) -> DataFrame | None:
    """The Parquet files below ``path``, or None while there are none. Other faults are raised."""
    try:
        return spark.read.option("basePath", base).parquet(path)
    except AnalysisException as e:
        # a partitioned output without rows is a folder without files
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _commits(spark: SparkSession, sink: str) -> DataFrame | None:
    return _read(spark, f"{sink}/{COMMITS}", f"{sink}/{COMMITS}")


def is_committed(spark: SparkSession, sink: str, batch_id: int) -> bool:
    c = _commits(spark, sink)
    return c is not None and c.where(F.col("batch_id") == batch_id).limit(1).count() > 0


def commit_batch(spark: SparkSession, sink: str, batch_id: int,
                 outputs: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> None:
    """Write every output of one micro-batch, then commit them together.
    ``partition_by`` names partition columns per output (for pruning on read)."""
    if is_committed(spark, sink, batch_id):
        return
    attempt = uuid.uuid4().hex
    for name, df in outputs.items():
        writer = df.write.mode("append")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(f"{sink}/{name}/attempt={attempt}")
    log = spark.createDataFrame([(int(batch_id), attempt)], "batch_id long, attempt string")
    log.write.mode("append").parquet(f"{sink}/{COMMITS}")


def read_state(spark: SparkSession, sink: str, name: str) -> DataFrame | None:
    """Rows of output ``name`` from committed attempts only (first per batch), or
    None before the first such row."""
    commits = _commits(spark, sink)
    data = _read(spark, f"{sink}/{name}", f"{sink}/{name}/attempt=*")
    if commits is None or data is None:
        return None
    first = commits.groupBy("batch_id").agg(F.min_by("attempt", "attempt").alias("attempt"))
    return data.join(first.select("attempt"), "attempt", "left_semi").drop("attempt")


def read_table(spark: SparkSession, sink: str, name: str) -> DataFrame:
    """Like :func:`read_state`, for callers that need the table to exist."""
    table = read_state(spark, sink, name)
    if table is None:
        raise FileNotFoundError(f"no rows of {name} committed under {sink}")
    return table


def undelivered(requests: DataFrame, batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``requests``, taken from ``batch``, whose id is not in ``stored``, which is partitioned by ``day``.

    A redelivery repeats the request's time and so its day, however late it comes:
    only the partitions of the days in ``batch`` are read."""
    if stored is None:
        return requests
    days = [r["day"] for r in batch.where("ts is not null").select(F.to_date("ts").alias("day")).distinct().collect()]
    return requests.join(stored.where(F.col("day").isin(days)).select("request_id"), "request_id", "left_anti")
