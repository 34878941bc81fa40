"""File exports: JSON Lines, dictionary documents and nested food documents.

All writers are Spark writers (parallel, one file per task); single JSON
arrays are built only from bounded dimensions (definitions, layouts) as one
row holding the array text. Writers never replace existing output: callers
pass a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foodcomp.functions import names
from foodcomp.functions.cells import NULL_TOKENS, remark_text, type_cells
from foodcomp.functions.text import ustrip
from foodcomp.operators import ingest
from foodcomp.plans.ordering import with_global_row_number
from foodcomp.plans.snapshot import Snapshot

FOOD_EXPORT_COLUMNS = ["food_number", "index_number", "food_name", "group_code", "group_name"]
FACT_EXPORT_COLUMNS = ["food_number", "tag", "value", "estimated", "table_id"]
# Entry names of a column dictionary that are key or remarks columns, not nutrients.
RESERVED_DICTIONARY_IDS = ["group", "food_number", "index", "edible_base", "remarks"]
JSON_NULLS = {"ignoreNullFields": "false"}

FOOD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FOOD_EXPORT_COLUMNS])
DICTIONARY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("columns", T.MapType(T.StringType(), T.StructType([
        T.StructField("component_id", T.StringType()), T.StructField("label_jp", T.StringType()),
        T.StructField("unit", T.StringType())]))),
])


def write_json_array(df: DataFrame, path: str) -> None:
    """Write a bounded frame as one file holding one JSON array of its rows."""
    doc = df.agg(F.to_json(F.collect_list(F.struct(*df.columns)), JSON_NULLS).alias("value"))
    doc.coalesce(1).write.mode("errorifexists").text(path)


def write_jsonl(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def export_jsonl(snap: Snapshot, out: str) -> None:
    """Foods (every first-occurrence winner, nameless ones included) in food_number
    order, all emitted facts before deduplication, and the definitions array."""
    foods = snap.winners.select(*FOOD_EXPORT_COLUMNS).orderBy("food_number")
    write_jsonl(foods, f"{out}/foods")
    facts = ingest.union_source_tables(snap.sheet_rows, snap.layouts).select(*FACT_EXPORT_COLUMNS)
    write_jsonl(facts, f"{out}/food_nutrients")
    write_json_array(snap.definitions, f"{out}/nutrient_defs")


def read_foods_jsonl(spark: SparkSession, out: str) -> DataFrame:
    """The foods file read back with 1-based line numbers (lines are in food_number
    order, so numbering by food_number reproduces them)."""
    foods = spark.read.schema(FOOD_SCHEMA).json(f"{out}/foods")
    numbered = with_global_row_number(foods, ["food_number"], name="line_no")
    return numbered.select("line_no", *FOOD_EXPORT_COLUMNS)


def write_dictionaries(headers: DataFrame, out: str) -> None:
    """One JSON document per workbook: {path, columns: {position: {component_id,
    label_jp, unit}}} with explicit nulls, from :func:`ingest.header_merge` rows."""
    docs = headers.groupBy("path").agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("col_idx").cast("string"),
        F.struct("component_id", F.col("label").alias("label_jp"), "unit")))).alias("columns"))
    docs.select(F.to_json(F.struct("path", "columns"), JSON_NULLS).alias("value")).write.mode(
        "overwrite").text(out)


def read_dictionaries(spark: SparkSession, out: str) -> DataFrame:
    """Nutrient entries of the dictionary documents: id present and not reserved."""
    docs = spark.read.schema(DICTIONARY_SCHEMA).json(out)
    entries = docs.select("path", F.explode("columns").alias("pos", "e"))
    return entries.where(F.col("e.component_id").isNotNull()
                         & ~F.col("e.component_id").isin(RESERVED_DICTIONARY_IDS)).select(
        "path", F.col("pos").cast("int").alias("col_idx"), F.col("e.component_id").alias("component_id"),
        F.col("e.unit").alias("unit"))


def nested_documents(snap: Snapshot) -> DataFrame:
    """One document per main-table food, from its first row: nutrient id → {value, text,
    unit} from the merged header, remarks and legacy name metadata. Estimates and traces
    have a value; cells that mean "not measured" are left out. For a repeated id the
    rightmost cell left wins."""
    rows = ingest.cleaned_rows(snap.sheet_rows, snap.layouts).where(F.col("table_id") == "main")
    first = snap.winners.select("path", "row_idx", "food_number")
    rows = rows.join(first, ["path", "row_idx", "food_number"], "left_semi").dropDuplicates(["food_number"])
    headers = ingest.header_merge(snap.sheet_rows, snap.layouts).where(F.col("component_id").isNotNull())
    hdr = headers.groupBy("path").agg(F.collect_list(F.struct("col_idx", "component_id", "unit")).alias("h"))
    j = rows.join(hdr, "path")
    cells = j.select("path", "row_idx", "cells", F.explode("h").alias("c"))
    texts = cells.select("path", "row_idx", F.col("c.component_id").alias("cid"), F.col("c.unit").alias("unit"),
                         F.col("c.col_idx").alias("col_idx"), ustrip(F.get("cells", F.col("c.col_idx"))).alias("text"))
    typed = type_cells(texts.where(F.col("text").isNotNull() & ~F.col("text").isin(NULL_TOKENS)), "text")
    last = typed.groupBy("path", "row_idx", "cid").agg(
        F.max_by(F.struct("value", "text", "unit"), "col_idx").alias("v"))
    per_row = last.groupBy("path", "row_idx").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("cid", "v")))).alias("nutrients"))
    meta = names.legacy_metadata(F.col("food_name"))
    base = rows.select("path", "row_idx", "food_number", "index_number", "food_name", "group_code",
                       remark_text(F.get("cells", F.col("remarks_col"))).alias("remarks"),
                       F.struct(meta["group_a"].alias("group"), meta["category_a"].alias("category"),
                                meta["item_a"].alias("item")).alias("metadata"))
    return base.join(per_row, ["path", "row_idx"], "left")


def export_nested_documents(snap: Snapshot, out: str) -> DataFrame:
    docs = nested_documents(snap)
    docs.write.mode("errorifexists").json(out)
    return docs


def convert_main_table(snap: Snapshot, out: str) -> DataFrame:
    """The older single-table conversion of main-table workbooks to JSON: every
    keyed row as a food record with left-to-right name parts and remarks, its
    facts, the main tags labelled from the base-component dictionary in column
    order, and a per-workbook summary. Returns the food records."""
    rows = ingest.cleaned_rows(snap.sheet_rows, snap.layouts).where(F.col("table_id") == "main")
    parts = names.path_parts(F.col("food_name"))
    foods = rows.select(
        "path", "row_idx", "food_number", "index_number", "food_name", "group_code",
        parts["subgroup"].alias("subgroup"), parts["category"].alias("category"),
        parts["item"].alias("item"),
        remark_text(F.get("cells", F.col("remarks_col"))).alias("remarks"))
    write_jsonl(foods.drop("path", "row_idx"), f"{out}/foods")
    facts = ingest.unpivot_nutrients(snap.sheet_rows, snap.layouts).where(F.col("table_id") == "main")
    write_jsonl(facts.select("food_number", "tag", "value", "estimated"), f"{out}/nutrients")
    tags = ingest.header_tag_map(snap.sheet_rows, snap.layouts).where(F.col("table_id") == "main")
    first = tags.groupBy("tag").agg(F.min("col_idx").alias("col_idx"))
    labels = snap.labels.where(F.col("family") == "main").dropDuplicates(["tag"]).select(
        "tag", "label_jp", "label_en", "unit")
    defs = first.join(labels, "tag", "left").select(
        "tag", F.coalesce("label_jp", "tag").alias("label_jp"), F.coalesce("label_en", "tag").alias("label_en"),
        F.coalesce("unit", F.lit("")).alias("unit"), F.col("col_idx").alias("excel_col"))
    write_json_array(defs, f"{out}/nutrient_defs")
    summary = ingest.conversion_summary(snap.sheet_rows, snap.layouts).where(F.col("table_id") == "main")
    write_json_array(summary, f"{out}/summary")
    return foods
