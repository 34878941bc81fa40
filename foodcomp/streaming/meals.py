"""Continuous meal totals: portion lists arrive as files; each micro-batch is
validated and totalled against the static published snapshot and committed
exactly once (valid meals' totals and rejected meals in separate tables).

A meal is one input row, so a micro-batch holds whole meals and needs no
state across batches; progress lives in the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foodcomp.operators import meals
from foodcomp.sources.tables import SCHEMAS
from foodcomp.streaming import sink as sinks


def meal_spec_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Portion lists from Parquet files arriving in ``source`` (oldest first)."""
    return (spark.readStream.schema(SCHEMAS["meal_specs"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def start_meal_totals(specs: DataFrame, master: DataFrame, facts: DataFrame, definitions: DataFrame,
                      sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; totals go to ``<sink>/totals``, rejected meals to ``<sink>/rejected``."""
    spark = specs.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        status = meals.validate_portions(batch, master)
        totals = meals.meal_totals(batch, master, facts, definitions)
        rejected = status.where(F.col("status") != "ok")
        sinks.commit_batch(spark, sink, batch_id, {"totals": totals, "rejected": rejected})

    writer = specs.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_totals(spark: SparkSession, sink: str) -> DataFrame:
    return sinks.read_table(spark, sink, "totals")


def read_rejected(spark: SparkSession, sink: str) -> DataFrame:
    return sinks.read_table(spark, sink, "rejected")
