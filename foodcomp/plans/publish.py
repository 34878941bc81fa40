"""Publishing the snapshot: the four core tables written together.

Every run writes a complete new snapshot under ``<root>/runs/<run_id>/`` and
only then appends its id to the ``<root>/published`` log. Readers take the
latest published run, so a run that fails half-way is never seen and the
previous snapshot stays readable; nothing is overwritten in place. Facts are
partitioned by ``table_id`` so that a filter on the source table reads only
that table's files, and sorted within files by (food_number, tag) so that
Parquet min/max statistics skip row groups on key lookups.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodcomp.operators import ingest, search
from foodcomp.plans.snapshot import Snapshot
from foodcomp.session import ensure_checkpoint_dir

CORE_TABLES = ("tables", "foods", "nutrient_defs", "food_nutrients")
SIDE_TABLES = ("food_aliases", "search_tokens", "rejects")


def new_run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def publish_snapshot(snap: Snapshot, root: str, run_id: str | None = None) -> str:
    """Write tables, foods, nutrient_defs, food_nutrients, the search tables and all
    rejected input of ``snap`` as one snapshot under ``root``; return the run id."""
    run_id = run_id or new_run_id()
    base = f"{root.rstrip('/')}/runs/{run_id}"
    snap.tables.write.mode("errorifexists").parquet(f"{base}/tables")
    snap.master.write.mode("errorifexists").parquet(f"{base}/foods")
    snap.definitions.write.mode("errorifexists").parquet(f"{base}/nutrient_defs")
    (snap.facts.sortWithinPartitions("table_id", "food_number", "tag")
     .write.mode("errorifexists").partitionBy("table_id").parquet(f"{base}/food_nutrients"))
    ingest.ingest_rejects(snap.sheet_rows, snap.layouts, snap.food_groups).write.mode(
        "errorifexists").parquet(f"{base}/rejects")
    publish_search_tables(snap, base)
    log =snap.spark.createDataFrame(
        [(run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "run_id string, published_at timestamp_ntz")
    log.write.mode("append").parquet(f"{root.rstrip('/')}/published")
    return run_id


def publish_search_tables(snap: Snapshot, base: str) -> None:
    """Write the aliases and the token index of the foods already written under ``base``."""
    ensure_checkpoint_dir(snap.spark)
    foods = snap.spark.read.parquet(f"{base}/foods")
    matches = search.term_matches(foods, snap.synonyms).checkpoint()
    search.build_aliases(foods, matches, snap.synonyms).write.mode("errorifexists").parquet(f"{base}/food_aliases")
    aliases = snap.spark.read.parquet(f"{base}/food_aliases")
    search.search_tokens(foods, aliases).write.mode("errorifexists").parquet(f"{base}/search_tokens")


def latest_run(spark: SparkSession, root: str) -> str:
    """Id of the most recently published run (one small aggregate)."""
    row = spark.read.parquet(f"{root.rstrip('/')}/published").agg(
        F.max_by("run_id", "published_at").alias("r")).first()
    if row is None or row["r"] is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return row["r"]


def read_snapshot(spark: SparkSession, root: str, run_id: str | None = None) -> dict[str, DataFrame]:
    """The published tables of ``run_id`` (default: the latest)."""
    run_id = run_id or latest_run(spark, root)
    base = f"{root.rstrip('/')}/runs/{run_id}"
    return {name: spark.read.parquet(f"{base}/{name}") for name in (*CORE_TABLES, *SIDE_TABLES)}
