"""Migrating a stored foods table to the name-hierarchy schema.

Old foods tables lack the hierarchy columns. The migration adds any that are
missing (as nulls), recomputes all four from ``food_name``, and keeps the
previous values of foods whose recomputed base name is empty (``rejected``).
The result is written as a new table next to the old one, never over it; a
dry run only reports counts. Re-running on the output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodcomp.functions import names

HIERARCHY_COLUMNS = ["category", "subcategory", "base_name", "detail"]


def add_missing_columns(foods: DataFrame) -> DataFrame:
    for c in HIERARCHY_COLUMNS:
        if c not in foods.columns:
            foods = foods.withColumn(c, F.lit(None).cast("string"))
    return foods


def backfill_name_hierarchy(foods: DataFrame) -> DataFrame:
    """Every food with recomputed hierarchy columns and a ``status``."""
    foods = add_missing_columns(foods)
    parts = names.hierarchy(F.col("food_name"))
    ok = parts["base_name"].isNotNull()
    keep = [c for c in foods.columns if c not in HIERARCHY_COLUMNS]
    return foods.select(
        *keep, *[F.when(ok, parts[c]).otherwise(F.col(c)).alias(c) for c in HIERARCHY_COLUMNS],
        F.when(ok, "updated").otherwise("rejected").alias("status"))


def migration_counts(result: DataFrame) -> DataFrame:
    """One row: total, updated and rejected foods."""
    return result.agg(F.count("*").alias("total"),
                      F.count_if(F.col("status") == "updated").alias("updated"),
                      F.count_if(F.col("status") == "rejected").alias("rejected"))


def migrate_foods_table(spark: SparkSession, source: str, target: str | None,
                        dry_run: bool = False) -> DataFrame:
    """Migrate the Parquet foods table at ``source``.

    A dry run returns the counts and writes nothing; otherwise the migrated
    table is written to ``target`` (which must not exist yet) and the rejected
    foods are returned."""
    result = backfill_name_hierarchy(spark.read.parquet(source))
    if dry_run:
        return migration_counts(result)
    if target is None:
        raise ValueError("target is required unless dry_run")
    result.drop("status").write.mode("errorifexists").parquet(target)
    return result.where(F.col("status") == "rejected")
