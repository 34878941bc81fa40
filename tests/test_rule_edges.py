"""Rules at their edges, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from foodcomp.functions.names import hierarchy
from foodcomp.operators import ingest, meals, quality, search


def test_a_token_is_found_before_it_is_lowered(spark):
    row = spark.createDataFrame([("İstanbul ABC-1",)], "t string").select(search.tokens(F.col("t")).alias("t")).first()
    assert len(row.t) == 3 and row.t[0].endswith("stanbul") and row.t[1:] == ["abc", "1"]


def test_a_name_goes_on_after_a_line_break(spark):
    parts = hierarchy("n")
    row = spark.createDataFrame([("＜穀類＞　こむぎ　生\nゆで",)], "n string").select(parts["detail"].alias("d")).first()
    assert row.d == "生\nゆで"


@pytest.mark.parametrize("water,severity", [(34.4, None), (34.5, "WARNING")])
def test_a_total_of_105_is_balanced(spark, water, severity):
    values = dict(zip(quality.MASS_TAGS, (water, 18.8, 28.1, 19.2, 4.5)))
    master = spark.createDataFrame([("1", "a")], "food_number string, food_name string")
    facts = spark.createDataFrame([("1", t, v, "main") for t, v in values.items()], "food_number string, tag string, value double, table_id string")
    assert [r.severity for r in quality.check_mass_balance(master, facts).collect()] == [severity] * (severity is not None)


@pytest.mark.parametrize("name,want", [
    ("甲［x]y［b］c", (None, None, "甲［x]y［b］c", None)), ("甲［］乙", (None, None, "甲", "乙")), ("［あ］", (None, "あ", None, None)),
    ("甲［a］b］c]d］", (None, "a］b", "甲", "c]d］")), ("甲］［乙 丙", (None, None, "甲］［乙", "丙")),
])
def test_brackets_of_a_name(spark, name, want):
    parts = hierarchy("n")
    row = spark.createDataFrame([(name,)], "n string").select(*[parts[c] for c in ("category", "subcategory", "base_name", "detail")]).first()
    assert tuple(row) == want


def test_a_value_that_changes_back_is_revised_twice(spark):
    """Three invented editions of a small sheet; the second repeats the food, the fourth has no number."""
    keys = {"group": 0, "food_number": 1, "index": 2, "name": 3}
    layouts = spark.createDataFrame([("main", 1, "a.xlsx", "s", "t", "t", 1, 2, keys, None)],
                                    "table_id string, priority int, file string, sheet string, table_name string, table_name_en string, "
                                    "id_row int, data_start int, key_cols map<string,int>, remarks_col int")
    rows = []
    for edition, values in (("2000", ["1.50"]), ("2010", ["(1.5)", "7"]), ("2015", ["-"]), ("2020", ["1.5"]), ("2021", ["1.50"])):
        cells = [[None, None, None, None, "WATER"], *[["01", "1001", "1", "a", v] for v in values]]
        rows += [(f"editions/{edition}/a.xlsx", "s", i + 1, c) for i, c in enumerate(cells)]
    sheets = spark.createDataFrame(rows, "path string, sheet string, row_idx int, cells array<string>")
    found = ingest.edition_revisions(sheets, layouts).orderBy("path").collect()
    assert [(r.path[9:13], r.estimated, r.previous_path[9:13], r.previous_value) for r in found] == [("2010", True, "2000", 1.5), ("2020", False, "2010", 1.5)]


def test_supplies_that_cancel_out_have_no_share(spark):
    master = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "food_number string, food_name string")
    facts = spark.createDataFrame([(f, "X", "main", v) for f, v in (("1", 0.1), ("2", 0.2), ("3", -0.3))], "food_number string, tag string, table_id string, value double")
    tags = spark.createDataFrame([("X", "x", "g")], "tag string, label_jp string, unit string")

    def sources(spec):
        specs = spark.createDataFrame([(1, spec, None), (2, "1:5,2:x", None)], "meal_id long, spec string, table_param string")
        return [(r.food_number, r.supplied, r.share, r.cumulative_share) for r in meals.nutrient_sources(specs, master, facts, tags).orderBy("rank").collect()]

    assert sources("1:100,2:100,3:100") == [("2", 0.2, None, None), ("1", 0.1, None, None), ("3", -0.3, None, None)]
    assert sources("1:100,1:100,2:100") == [("1", 0.2, 0.5, 0.5), ("2", 0.2, 0.5, 1.0)]
