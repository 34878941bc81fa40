"""Incremental, restartable ingest of raw request-log files into the clean log
table, partitioned by UTC day.

New files are picked up by the file source; each micro-batch keeps the first
delivery of every request id, drops ids already stored (read back from the
committed table, for the days in the batch), quarantines rows without a
request id or ts, and commits the clean rows and the quarantine together
through the exactly-once sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foodcomp.operators.metering import rejected_log_rows, request_log
from foodcomp.sources.tables import SCHEMAS
from foodcomp.streaming import sink as sinks


def log_file_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["api_requests"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def start_log_ingest(raw: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    spark = raw.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        clean = sinks.undelivered(request_log(batch), batch, sinks.read_state(spark, sink, "requests"))
        sinks.commit_batch(spark, sink, batch_id,
                           {"requests": clean, "quarantine": rejected_log_rows(batch)},
                           partition_by={"requests": ["day"]})

    writer = raw.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_log(spark: SparkSession, sink: str) -> DataFrame:
    return sinks.read_table(spark, sink, "requests")
