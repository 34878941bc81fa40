"""Explicit schemas and readers for the input tables.

Every table is read with a declared schema, so a malformed file fails fast
instead of silently changing types, and only the columns a plan selects are
read from Parquet (column pruning) with its filters pushed into the scan.
Log timestamps are stored without a zone; they are read as TIMESTAMP_NTZ and
interpreted as UTC by :func:`utc`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
NTZ = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "sheet_rows": T.StructType([
        T.StructField("path", S), T.StructField("sheet", S),
        T.StructField("row_idx", I), T.StructField("cells", T.ArrayType(S)),
    ]),
    "sheet_layouts": T.StructType([
        T.StructField("table_id", S), T.StructField("priority", I),
        T.StructField("file", S), T.StructField("sheet", S),
        T.StructField("table_name", S), T.StructField("table_name_en", S),
        T.StructField("id_row", I), T.StructField("data_start", I),
        T.StructField("key_cols", T.MapType(S, I)), T.StructField("remarks_col", I),
    ]),
    "food_groups": T.StructType([T.StructField("group_code", S), T.StructField("group_name", S)]),
    "nutrient_labels": T.StructType([
        T.StructField("tag", S), T.StructField("family", S), T.StructField("label_jp", S),
        T.StructField("label_en", S), T.StructField("unit", S),
    ]),
    "basis_suffixes": T.StructType([
        T.StructField("family", S), T.StructField("suffix", S), T.StructField("table_id", S),
        T.StructField("unit_jp", S), T.StructField("unit_en", S),
    ]),
    "synonyms": T.StructType([T.StructField("term", S), T.StructField("synonym", S)]),
    "api_keys": T.StructType([
        T.StructField("api_key", S), T.StructField("plan", S), T.StructField("label", S),
        T.StructField("email", S), T.StructField("created_at", NTZ),
    ]),
    "api_requests": T.StructType([
        T.StructField("request_id", L), T.StructField("ts", NTZ),
        T.StructField("received_at", NTZ), T.StructField("authorization", S),
        T.StructField("endpoint", S),
    ]),
    "meal_specs": T.StructType([
        T.StructField("meal_id", L), T.StructField("spec", S),
        T.StructField("table_param", S), T.StructField("submitted_at", NTZ),
    ]),
    "search_queries": T.StructType([
        T.StructField("query_id", L), T.StructField("query", S), T.StructField("limit_param", I),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def utc(col: Column | str) -> Column:
    """Interpret a zone-less timestamp as a UTC instant, whatever the session zone.

    A cast reads the wall clock in the session zone, so the wall clock is first
    moved from UTC to the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), c).cast(T.TimestampType())


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, base).sheet_rows``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
