"""Global row numbering without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. Here
rows are split into ordered ranges, each range is processed locally, and a
prefix over the (few) ranges combines the local results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foodcomp.session import ensure_checkpoint_dir


def with_global_row_number(df: DataFrame, order_cols: list[str], name: str = "row_no",
                           partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order_cols`` order (ties
    broken by all columns for determinism)."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # Partition ids are only stable once the range partitioning is materialized.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *order_cols).checkpoint(eager=True)
    ranged = ranged.withColumn("_pid", F.spark_partition_id())
    local = Window.partitionBy("_pid").orderBy(*order_cols, *[c for c in df.columns if c not in order_cols])
    ranged = ranged.withColumn("_local", F.row_number().over(local))
    sizes = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_pid", "_off")
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("long")).drop("_pid", "_local", "_off")


def with_running_max_before(df: DataFrame, time_col: str, tie_col: str, value: str,
                            name: str = "max_before", bucket_seconds: int = 60) -> DataFrame:
    """Add ``name`` = max of ``value`` over all rows strictly earlier in
    (``time_col``, ``tie_col``) order (null for the first row), without a
    global window: rows fall into time buckets, each bucket's maximum is
    combined by a prefix over the (few) buckets, and only rows within one
    bucket are ordered together."""
    b = F.floor(F.unix_micros(time_col) / (bucket_seconds * 1_000_000))
    df = df.withColumn("_b", b)
    earlier_local = Window.partitionBy("_b").orderBy(time_col, tie_col).rowsBetween(
        Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.max(value).over(earlier_local))
    per_bucket = df.groupBy("_b").agg(F.max(value).alias("_bmax"))
    earlier_buckets = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.withColumn("_prev", F.max("_bmax").over(earlier_buckets)).select("_b", "_prev")
    out = local.join(prefix, "_b")
    return out.withColumn(name, F.greatest("_local", "_prev")).drop("_b", "_local", "_prev")
