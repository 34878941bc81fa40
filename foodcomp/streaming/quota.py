"""Request metering as a stream, in event time, tolerating late rows and restarts.

The log arrives in delivery (``received_at``) order. A request is ``late``
when its ``ts`` is more than the allowed lateness before the largest ``ts``
delivered before it; late requests are reported on a side output and not
counted. Other keyed requests are admitted while their (key, UTC day) has
fewer admitted requests than the plan's limit, in delivery order.
Redeliveries of a request id are ignored.

"Largest ts delivered before" is a running maximum over the whole stream, so
the rule is not a per-key function; each micro-batch is therefore processed
with ``foreachBatch`` as a batch plan, and the state lives in tables
committed atomically with the batch's outputs (see :mod:`sink`):

* ``state_max``: one row per batch with its largest ts;
* ``state_admitted``: admitted counts per (key, day), partitioned by day —
  a day's counters are no longer read once the running maximum minus the
  lateness has passed its end, since no non-late row can reach it;
* ``state_seen``: delivered request ids, partitioned by the request's UTC day;
  a batch reads the days that it holds, so a redelivery is known at any delay.

Within a batch, the running maximum is computed over delivery ranges (no
single-task window) and admissions use the same bucketed ranking as the batch
meter, seeded with the stored counters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foodcomp.operators.metering import MICROS, admit_in_order, bearer_key
from foodcomp.plans.ordering import with_running_max_before
from foodcomp.sources.tables import SCHEMAS, utc
from foodcomp.streaming import sink as sinks

DEFAULT_LATENESS_SECONDS = 2 * 3600
OUTPUT_COLUMNS = ["request_id", "api_key", "day", "decision"]


def request_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["api_requests"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def _prepared(raw: DataFrame) -> DataFrame:
    """First delivery per request id with its key and UTC day."""
    first = raw.where(F.col("request_id").isNotNull() & F.col("ts").isNotNull()).groupBy(
        "request_id").agg(F.min(F.struct("received_at", "ts", "authorization")).alias("r"))
    return first.select(
        "request_id", utc("r.ts").alias("ts"), F.to_date(F.col("r.ts")).alias("day"),
        utc("r.received_at").alias("received_at"), bearer_key(F.col("r.authorization")).alias("api_key"))


def with_lateness(requests: DataFrame, lateness_seconds: int, max_before: F.Column | None = None) -> DataFrame:
    """Deduplicated requests, marked ``late`` or not; ``max_before`` is the largest ts of earlier input."""
    ordered = with_running_max_before(requests, "received_at", "request_id", "ts", "_prior")
    prior = F.greatest("_prior", max_before) if max_before is not None else F.col("_prior")
    late = F.coalesce(F.unix_micros("ts") < F.unix_micros(prior) - lateness_seconds * MICROS, F.lit(False))
    return ordered.withColumn("late", late).drop("_prior")


def decide(marked: DataFrame, api_keys: DataFrame, admitted_before: DataFrame | None = None) -> DataFrame:
    """Decisions for requests of :func:`with_lateness`, processed in delivery order; the
    optional state seeds the per-key-day counters."""
    keyed = marked.where(~F.col("late") & F.col("api_key").isNotNull()).select("request_id", "api_key", "day", "received_at")
    uncounted = marked.where(F.col("late") | F.col("api_key").isNull()).select(
        "request_id", "api_key", "day", F.when(F.col("late"), "late").otherwise("anonymous").alias("decision"))
    admitted = admit_in_order(keyed, api_keys, "received_at", admitted_before).select(*OUTPUT_COLUMNS)
    return admitted.unionByName(uncounted)


def quota_stream_batch(api_requests: DataFrame, api_keys: DataFrame,
                       lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """The stream's final result computed in one batch (for checks and backfills)."""
    return decide(with_lateness(_prepared(api_requests), lateness_seconds), api_keys)


def start_quota_stream(requests: DataFrame, api_keys: DataFrame, sink: str, checkpoint: str,
                       lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
                       available_now: bool = True) -> StreamingQuery:
    spark = requests.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        reqs = sinks.undelivered(_prepared(batch), batch, sinks.read_state(spark, sink, "state_seen")).persist()
        maxes = sinks.read_state(spark, sink, "state_max")
        counts = sinks.read_state(spark, sink, "state_admitted")
        max_before = None
        if maxes is not None:
            # as a number: a timestamp would arrive here in the local time zone
            m = maxes.agg(F.unix_micros(F.max("max_ts")).alias("m")).first()["m"]
            if m is not None:
                max_before = F.timestamp_micros(F.lit(m))
                horizon = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=m, seconds=-lateness_seconds)).date()
                counts = counts.where(F.col("day") >= F.lit(horizon)) if counts is not None else None
        before = None
        if counts is not None:
            before = counts.groupBy("api_key", "day").agg(F.sum("admitted").alias("admitted"))
        # kept, as each use would order the whole batch again
        marked = with_lateness(reqs, lateness_seconds, max_before).persist()
        decided = decide(marked, api_keys, before).persist()
        admitted = decided.where(F.col("decision") == "admitted").groupBy("api_key", "day").agg(
            F.count("*").alias("admitted"))
        try:
            sinks.commit_batch(spark, sink, batch_id, {
                "decisions": decided,
                "late": decided.where(F.col("decision") == "late"),
                "state_seen": reqs.select("request_id", "day"),
                "state_max": reqs.agg(F.max("ts").alias("max_ts")),
                "state_admitted": admitted,
            }, partition_by={"state_seen": ["day"], "state_admitted": ["day"]})
        finally:
            decided.unpersist()
            marked.unpersist()
            reqs.unpersist()

    writer = requests.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_decisions(spark: SparkSession, sink: str) -> DataFrame:
    return sinks.read_table(spark, sink, "decisions")
