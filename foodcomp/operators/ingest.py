"""Ingest: raw workbook grids to the long fact table and its dimensions.

Input is ``sheet_rows`` (one row per spreadsheet row, cells by position) and
the ``sheet_layouts`` manifest that says, per source table, which file and
sheet hold it, where its tag row and data start, and which columns hold keys.

The plan is: match rows to layouts (broadcast of the fixed manifest), read
the tag row of each workbook into ``(path, col_idx, tag)``, clean key columns
of data rows, attach each row's tag list by an equi-join on ``path`` and
explode it into typed cells. First-occurrence rules (facts, foods, tag
definitions) are ``min(struct(order..., payload...))`` aggregations, which
Spark computes partially on the map side, so neither a hot food nor a hot
workbook concentrates rows in one task, and the result does not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foodcomp.functions import names
from foodcomp.functions.cells import remark_text, type_cells
from foodcomp.functions.text import (is_decimal, last_segment, ustrip, ustrip_or_null)

# Captions that share the tag row with real tags.
TAG_ROW_CAPTIONS = ["成分識別子", "単位"]
# Row of the unit texts in the main-table layout.
MAIN_UNIT_ROW = 11
# Rows whose label fragments make up the main-table header.
MAIN_HEADER_ROWS = (3, 12)
# Units recognised in merged main-table headers, in match priority.
HEADER_UNITS = ["μg", "µg", "mg", "g", "kJ", "kcal", "%"]
# Cell values that mean "not measured" rather than an unreadable cell.
MISSING_MARKERS = ["", "-", "NaN", "*", "…"]


def _key(name: str):
    return F.try_element_at(F.col("key_cols"), F.lit(name))


def layout_rows(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Rows of workbooks named in the manifest, restricted to the layout's sheet,
    with the layout's columns attached."""
    lay = layouts.select(
        F.col("file").alias("_file"), F.col("sheet").alias("_sheet"), "table_id", "priority",
        "table_name", "id_row", "data_start", "key_cols", "remarks_col")
    rows = sheet_rows.withColumn("_file", last_segment("path"))
    return (rows.join(lay, (rows["_file"] == lay["_file"]) & (rows["sheet"] == lay["_sheet"]))
            .drop("_file", "_sheet"))


def header_tag_map(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """(path, table_id, col_idx, tag) for every tagged column of every workbook."""
    hdr = layout_rows(sheet_rows, layouts).where(F.col("row_idx") == F.col("id_row"))
    cells = hdr.select("path", "table_id", "key_cols", "remarks_col",
                       F.posexplode("cells").alias("col_idx", "cell"))
    tag = ustrip(F.col("cell"))
    keep = (tag.isNotNull() & (tag != "") & ~tag.isin(TAG_ROW_CAPTIONS)
            & ~F.array_contains(F.map_values("key_cols"), F.col("col_idx"))
            & ~F.coalesce(F.col("col_idx") == F.col("remarks_col"), F.lit(False)))
    return cells.where(keep).select("path", "table_id", F.col("col_idx").cast("int"), tag.alias("tag"))


def header_unit_map(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """(path, col_idx, unit) from the unit row of main-table workbooks, with
    ``…``, ASCII parentheses, the closing full-width parenthesis and spaces removed."""
    rows = layout_rows(sheet_rows, layouts).where(
        (F.col("table_id") == "main") & (F.col("row_idx") == MAIN_UNIT_ROW))
    cells = rows.select("path", F.posexplode("cells").alias("col_idx", "cell"))
    unit = F.translate(ustrip(F.col("cell")), "…()） 　", "")
    return (cells.where(unit.isNotNull() & (unit != "") & ~unit.isin(TAG_ROW_CAPTIONS))
            .select("path", F.col("col_idx").cast("int"), unit.alias("unit")))


def header_merge(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """One merged label, unit and derived id per column of main-table headers.

    The trimmed non-null cells of rows 3..12 are joined in row order with a
    space; the unit is the leftmost recognised unit text, the label what remains
    after removing every copy of it, and the id the upper-cased label with
    ``-`` and space turned into ``_``.
    """
    lo, hi = MAIN_HEADER_ROWS
    rows = layout_rows(sheet_rows, layouts).where(
        (F.col("table_id") == "main") & F.col("row_idx").between(lo, hi))
    cells = (rows.select("path", "row_idx", F.posexplode("cells").alias("col_idx", "cell"))
             .where(F.col("cell").isNotNull()))
    merged = cells.groupBy("path", "col_idx").agg(
        F.array_sort(F.collect_list(F.struct("row_idx", ustrip(F.col("cell")).alias("t")))).alias("parts"))
    full = F.array_join(F.transform("parts", lambda p: p["t"]), " ")
    unit_re = "(" + "|".join(HEADER_UNITS) + ")"
    unit = F.nullif(F.regexp_extract(full, unit_re, 1), F.lit(""))
    label = ustrip_or_null(F.when(unit.isNotNull(), F.replace(full, unit, F.lit(""))).otherwise(full))
    out = merged.select("path", F.col("col_idx").cast("int"), unit.alias("unit"), label.alias("label"))
    cid = F.translate(F.upper("label"), "- ", "__")
    return out.select("path", "col_idx", "label", "unit", cid.alias("component_id"))


def _data_rows(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Data rows of layout sheets with their raw key cells (nothing dropped yet)."""
    rows = layout_rows(sheet_rows, layouts).where(F.col("row_idx") >= F.col("data_start"))
    return rows.select(
        "path", "table_id", "priority", "row_idx", "cells", "remarks_col",
        F.get("cells", _key("food_number")).alias("raw_food_number"),
        F.get("cells", _key("index")).alias("raw_index"),
        F.get("cells", _key("name")).alias("raw_name"),
        F.get("cells", _key("group")).alias("raw_group"))


def normalize_food_number(raw) -> "F.Column":
    """Trimmed food number with leading zeros removed when it is all ASCII digits."""
    t = ustrip(raw)
    return F.when(t.rlike("^[0-9]+$"), F.regexp_replace(t, "^0+(?=[0-9])", "")).otherwise(t)


def _group_code(raw) -> "F.Column":
    t = ustrip(raw)
    v = F.when(is_decimal(t), t.try_cast("double"))
    whole = v.isNotNull() & (v == F.floor(v)) & (F.abs(v) < 1e15)
    return F.when(whole, F.format_string("%02d", v.cast("long")))


def _kept_flag():
    t = ustrip(F.col("raw_food_number"))
    return t.isNotNull() & (t != "") & (t != "nan")


def cleaned_rows(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """clean_food_rows plus the row's cells and remarks position, for later steps."""
    rows = _data_rows(sheet_rows, layouts).where(_kept_flag())
    return rows.select(
        "path", "table_id", "priority", "row_idx",
        normalize_food_number(F.col("raw_food_number")).alias("food_number"),
        ustrip_or_null(F.col("raw_index")).alias("index_number"),
        ustrip_or_null(F.col("raw_name")).alias("food_name"),
        _group_code(F.col("raw_group")).alias("group_code"),
        "cells", "remarks_col")


CLEAN_COLUMNS = ["path", "table_id", "priority", "row_idx", "food_number", "index_number",
                 "food_name", "group_code"]


def clean_food_rows(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Data rows with a usable food number; key texts trimmed, group code padded."""
    return cleaned_rows(sheet_rows, layouts).select(*CLEAN_COLUMNS)


def with_group_names(df: DataFrame, food_groups: DataFrame) -> DataFrame:
    """Add ``group_name`` by exact code; empty string for null or unknown codes."""
    groups = food_groups.select("group_code", F.col("group_name").alias("_gn"))
    return (df.join(groups, "group_code", "left")
            .withColumn("group_name", F.coalesce(F.col("_gn"), F.lit(""))).drop("_gn"))


def attach_group_names(sheet_rows: DataFrame, layouts: DataFrame, food_groups: DataFrame) -> DataFrame:
    rows = clean_food_rows(sheet_rows, layouts)
    return with_group_names(rows, food_groups).select(
        "path", "row_idx", "food_number", "group_code", "group_name")


def _tag_lists(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """One row per workbook with its tagged positions; bounded by the sheet width."""
    return (header_tag_map(sheet_rows, layouts).groupBy("path")
            .agg(F.collect_list(F.struct("col_idx", "tag")).alias("tags")))


def _typed_cells(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """One row per tagged position of every kept data row, typed."""
    rows = cleaned_rows(sheet_rows, layouts)
    joined = rows.join(_tag_lists(sheet_rows, layouts), "path")
    cells = joined.select("path", "table_id", "priority", "row_idx", "food_number", "cells",
                          F.inline("tags"))
    cells = cells.select("path", "table_id", "priority", "row_idx", "food_number", "col_idx", "tag",
                         F.get("cells", F.col("col_idx")).alias("raw"))
    return type_cells(cells)


def normalize_cells(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every tagged cell of every kept data row, typed into value and estimated flag."""
    return _typed_cells(sheet_rows, layouts).select(
        "path", "row_idx", "col_idx", "raw", "value", "estimated")


def unpivot_nutrients(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Long facts before deduplication: one row per tagged cell with a number."""
    return _typed_cells(sheet_rows, layouts).where(F.col("value").isNotNull()).select(
        "path", "row_idx", "col_idx", "table_id", "priority", "food_number", "tag", "value",
        "estimated")


def union_source_tables(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """All sources' long facts in one frame, duplicates kept. The layouts are
    scanned together, so the union is a single plan rather than eleven."""
    return unpivot_nutrients(sheet_rows, layouts).select(
        "path", "row_idx", "col_idx", "food_number", "tag", "value", "estimated", "table_id")


def first_facts(facts: DataFrame) -> DataFrame:
    """Keep the first fact per (food_number, tag, table_id) by (path, row_idx, col_idx).

    A food's facts of one table stay together, so gathering them later moves no rows."""
    first = facts.repartition("food_number", "table_id").groupBy("food_number", "tag", "table_id").agg(
        F.min(F.struct("path", "row_idx", "col_idx", "value", "estimated")).alias("f"))
    return first.select("food_number", "tag", "table_id", "f.value", "f.estimated")


def dedupe_facts(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    return first_facts(unpivot_nutrients(sheet_rows, layouts))


def edition_revisions(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every change of a nutrient value or its estimated flag from one workbook to the next.

    The published facts keep the value of the first edition, so this lists what later ones
    say instead. A workbook counts with its first value of a food and tag in a table, and
    is compared with the workbook before it, in path order, that has one. So a value that
    changes and changes back gives two rows, and one that is missing gives none."""
    fact = ["table_id", "food_number", "tag"]
    each = unpivot_nutrients(sheet_rows, layouts).groupBy(*fact, "path").agg(
        F.min(F.struct("row_idx", "col_idx", "value", "estimated")).alias("f"))
    before = Window.partitionBy(*fact).orderBy("path")
    held = [F.col("path"), F.col("f.value").alias("value"), F.col("f.estimated").alias("estimated")]
    rows = each.select(*fact, *held).withColumn("previous", F.lag(F.struct("path", "value", "estimated")).over(before))
    return rows.where((F.col("value") != F.col("previous.value")) | (F.col("estimated") != F.col("previous.estimated"))).select(
        *fact, "path", "value", "estimated", *[F.col(f"previous.{c}").alias(f"previous_{c}") for c in ("path", "value", "estimated")])


def _winners(rows: DataFrame) -> DataFrame:
    w = rows.groupBy("food_number").agg(F.min(F.struct(
        "priority", "path", "row_idx", "index_number", "food_name", "group_code")).alias("w"))
    return w.select("food_number", "w.path", "w.row_idx", "w.index_number", "w.food_name", "w.group_code")


MASTER_COLUMNS = ["food_number", "index_number", "food_name", "group_code", "group_name",
                  "category", "subcategory", "base_name", "detail"]


def food_winners(sheet_rows: DataFrame, layouts: DataFrame, food_groups: DataFrame) -> DataFrame:
    """First row per food across all sources (main first), named or not, with group name."""
    return with_group_names(_winners(clean_food_rows(sheet_rows, layouts)), food_groups)


def master_from_winners(winners: DataFrame) -> DataFrame:
    named = winners.where(F.col("food_name").isNotNull())
    parts = names.hierarchy(F.col("food_name"))
    return named.select("food_number", "index_number", "food_name", "group_code", "group_name",
                        *[parts[k].alias(k) for k in ("category", "subcategory", "base_name", "detail")])


def merge_food_master(sheet_rows: DataFrame, layouts: DataFrame, food_groups: DataFrame) -> DataFrame:
    """One master row per food: the first occurrence wins as a whole row; a winner
    without a name is rejected (see :func:`rejected_foods`)."""
    return master_from_winners(food_winners(sheet_rows, layouts, food_groups))


def rejected_foods(sheet_rows: DataFrame, layouts: DataFrame, food_groups: DataFrame) -> DataFrame:
    """Winners without a name: kept out of the master, reported here."""
    return food_winners(sheet_rows, layouts, food_groups).where(F.col("food_name").isNull()).select(
        "food_number", "path", "row_idx", "index_number", "group_code")


def collect_nutrient_defs(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Each tag's home table: its first occurrence by (priority, path, col_idx)."""
    tags = header_tag_map(sheet_rows, layouts)
    lay = layouts.select("table_id", "priority", "table_name")
    first = (tags.join(lay, "table_id").groupBy("tag")
             .agg(F.min(F.struct("priority", "path", "col_idx", "table_id", "table_name")).alias("d")))
    return first.select("tag", "d.table_id", "d.table_name", F.col("d.col_idx").alias("excel_col"))


def expand_nutrient_master(labels: DataFrame, suffixes: DataFrame, layouts: DataFrame) -> DataFrame:
    """The nutrient master: each family's base components crossed with the family's
    basis suffixes (an equi-join on family). ``AMMON-E`` takes no suffix; ``XN`` and
    ``XNA`` are added to amino2; a tag derived for several tables keeps the table
    of lowest priority."""
    lab = labels.dropDuplicates(["family", "tag"])
    suf = suffixes.dropDuplicates(["table_id"])
    crossed = lab.join(suf, "family").where((F.col("tag") != "AMMON-E") | (F.col("suffix") == ""))
    derived = crossed.select(
        F.concat("tag", "suffix").alias("tag"), "table_id", "label_jp", "label_en",
        F.coalesce(F.col("unit"), F.col("unit_jp")).alias("unit"))
    extra_tags = [("XN", "amino2"), ("XNA", "amino2")]
    spark = labels.sparkSession
    extra = spark.createDataFrame(
        [(t, tid, t, t, "") for t, tid in extra_tags],
        "tag string, table_id string, label_jp string, label_en string, unit string")
    allrows = derived.unionByName(extra)
    lay = layouts.select("table_id", "priority")
    best = (allrows.join(lay, "table_id", "left").groupBy("tag")
            .agg(F.min(F.struct(F.coalesce("priority", F.lit(1 << 30)).alias("p"), "table_id",
                                "label_jp", "label_en", "unit")).alias("m")))
    return best.select("tag", "m.table_id", "m.label_jp", "m.label_en", "m.unit")


def label_definitions(sheet_rows: DataFrame, layouts: DataFrame, labels: DataFrame,
                      suffixes: DataFrame) -> DataFrame:
    """Discovered tags with labels, unit and 0-based display order within their table."""
    defs = collect_nutrient_defs(sheet_rows, layouts)
    master = expand_nutrient_master(labels, suffixes, layouts).select(
        "tag", F.col("label_jp").alias("_jp"), F.col("label_en").alias("_en"), F.col("unit").alias("_u"))
    j = defs.join(master, "tag", "left")
    order = Window.partitionBy("table_id").orderBy("excel_col", "tag")
    return j.select(
        "tag", "table_id", "table_name",
        F.coalesce("_jp", "tag").alias("label_jp"), F.coalesce("_en", "tag").alias("label_en"),
        F.coalesce("_u", F.lit("")).alias("unit"),
        (F.row_number().over(order) - 1).cast("int").alias("sort_order"), "excel_col")


def tag_coverage(sheet_rows: DataFrame, layouts: DataFrame, labels: DataFrame,
                 suffixes: DataFrame) -> DataFrame:
    """Tags in headers but not in the master (``missing``) and the reverse (``extra``)."""
    found = collect_nutrient_defs(sheet_rows, layouts).select("tag", F.lit(True).alias("in_hdr"))
    master = expand_nutrient_master(labels, suffixes, layouts).select("tag", F.lit(True).alias("in_master"))
    j = found.join(master, "tag", "full_outer")
    side = F.when(F.col("in_master").isNull(), "missing").when(F.col("in_hdr").isNull(), "extra")
    return j.select("tag", side.alias("side")).where(F.col("side").isNotNull())


def name_hierarchy(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Distinct names of clean rows with their canonical hierarchy."""
    n = clean_food_rows(sheet_rows, layouts).where(F.col("food_name").isNotNull()).select("food_name").distinct()
    parts = names.hierarchy(F.col("food_name"))
    return n.select("food_name", *[parts[k].alias(k) for k in ("category", "subcategory", "base_name", "detail")])


def name_path(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    rows = clean_food_rows(sheet_rows, layouts).where(
        (F.col("table_id") == "main") & F.col("food_name").isNotNull())
    n = rows.select("food_name").distinct()
    parts = names.path_parts(F.col("food_name"))
    return n.select("food_name", *[parts[k].alias(k) for k in ("subgroup", "category", "item")])


def name_facets_of(master: DataFrame) -> DataFrame:
    parts = names.facets(F.col("food_name"))
    return master.select("food_number", *[parts[k].alias(k) for k in
                                          ("category", "subcategory", "subgroup", "base_name")])


def name_facets(sheet_rows: DataFrame, layouts: DataFrame, food_groups: DataFrame) -> DataFrame:
    return name_facets_of(merge_food_master(sheet_rows, layouts, food_groups))


def name_metadata_legacy(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    rows = _data_rows(sheet_rows, layouts).where(F.col("table_id") == "main")
    rows = rows.withColumn("name", ustrip(F.col("raw_name"))).where(F.col("name").isNotNull())
    parts = names.legacy_metadata(F.col("name"))
    return rows.select("path", "row_idx", *[parts[k].alias(k) for k in
                                            ("group_a", "category_a", "item_a", "subgroup_b",
                                             "category_b", "name_b")])


def extract_remarks(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    rows = cleaned_rows(sheet_rows, layouts).where(F.col("table_id") == "main")
    remark = remark_text(F.get("cells", F.col("remarks_col")))
    return (rows.select("path", "row_idx", "food_number", remark.alias("remarks"))
            .where(F.col("remarks").isNotNull()))


def conversion_summary(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per workbook: tagged columns, data rows, keyed rows and facts emitted."""
    lr = layout_rows(sheet_rows, layouts)
    paths = lr.groupBy("path", "table_id").agg(
        F.count_if(F.col("row_idx") >= F.col("data_start")).alias("data_rows"),
        F.count_if((F.col("row_idx") >= F.col("data_start")) & _kept_key(F.get("cells", _key("food_number"))))
        .alias("keyed_rows"))
    tags = header_tag_map(sheet_rows, layouts).groupBy("path").agg(F.count("*").alias("tag_columns"))
    facts = unpivot_nutrients(sheet_rows, layouts).groupBy("path").agg(F.count("*").alias("facts"))
    out = paths.join(tags, "path", "left").join(facts, "path", "left")
    return out.select("path", last_segment("path").alias("file"), "table_id",
                      F.coalesce("tag_columns", F.lit(0)).cast("long").alias("tag_columns"),
                      F.col("data_rows").cast("long"), F.col("keyed_rows").cast("long"),
                      F.coalesce("facts", F.lit(0)).cast("long").alias("facts"))


def _kept_key(raw):
    t = ustrip(raw)
    return t.isNotNull() & (t != "") & (t != "nan")


def food_name_conflicts(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Foods spelled differently across rows, sources or editions."""
    rows = clean_food_rows(sheet_rows, layouts)
    g = rows.groupBy("food_number").agg(
        F.array_sort(F.collect_set("food_name")).alias("names"), F.count("*").alias("rows"),
        F.array_sort(F.collect_set("table_id")).alias("tables"))
    return g.where(F.size("names") >= 2)


def ingest_rejects(sheet_rows: DataFrame, layouts: DataFrame, food_groups: DataFrame) -> DataFrame:
    """Everything the ingest drops: unknown workbooks, keyless rows, nameless foods
    and unreadable value cells."""
    files = layouts.select(F.col("file").alias("_file")).distinct()
    paths = sheet_rows.select("path").distinct().withColumn("_file", last_segment("path"))
    unknown = paths.join(files, "_file", "left_anti").select(
        F.lit("unknown_file").alias("kind"), "path", F.lit(None).cast("int").alias("row_idx"),
        F.lit(None).cast("int").alias("col_idx"), F.lit(None).cast("string").alias("raw"))
    no_key = _data_rows(sheet_rows, layouts).where(~_kept_flag()).select(
        F.lit("no_key").alias("kind"), "path", "row_idx", F.lit(None).cast("int").alias("col_idx"),
        F.col("raw_food_number").alias("raw"))
    no_name = rejected_foods(sheet_rows, layouts, food_groups).select(
        F.lit("no_name").alias("kind"), "path", "row_idx", F.lit(None).cast("int").alias("col_idx"),
        F.col("food_number").alias("raw"))
    cells = normalize_cells(sheet_rows, layouts)
    t = ustrip(F.col("raw"))
    bad = cells.where(F.col("value").isNull() & t.isNotNull() & ~t.isin(MISSING_MARKERS)).select(
        F.lit("bad_cell").alias("kind"), "path", "row_idx", "col_idx", "raw")
    return unknown.unionByName(no_key).unionByName(no_name).unionByName(bad)
