"""Cell, name and portion rules on hand-made rows (invented values)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from foodcomp.functions import names
from foodcomp.functions.cells import remark_text, type_cells
from foodcomp.operators import meals

CELLS = [
    ("12.5", 12.5, False), ("　12.5　", 12.5, False), ("(12.5)", 12.5, True),
    ("( 12.5 )", 12.5, True), ("(0)", 0.0, True), ("(Tr)", 0.0, True), ("Tr", 0.0, False),
    ("TR", 0.0, False), ("tr", 0.0, False), ("-1.5", -1.5, False), ("1e2", 100.0, False),
    (None, None, False), ("", None, False), ("-", None, False), ("*", None, False),
    ("…", None, False), ("NaN", None, False), ("(-)", None, False), ("( Tr )", None, False),
    ("20.3†", None, False), ("（1.5）", None, False), ("1.5d", None, False), ("inf", None, False),
]


def test_cell_typing(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CELLS)], "col_idx int, raw string")
    got = type_cells(df).orderBy("col_idx").collect()
    for row, (raw, value, est) in zip(got, CELLS):
        assert row["value"] == value, raw
        assert row["estimated"] == (est and value is not None), raw


@pytest.mark.parametrize("raw,expected", [
    ("(注記あり)", "注記あり"), ("  備考  ", "備考"), ("12.5", None), ("(3)", None), ("Tr", None),
    ("(tr)", None), ("-", None), ("NaN", None), ("*", None), ("（全角）", "（全角）"), (None, None),
])
def test_remarks(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "r string")
    assert df.select(remark_text("r").alias("x")).first()["x"] == expected


HIERARCHY = [
    ("＜鳥肉類＞　にわとり　［若どり・主品目］　むね　皮なし　生",
     ("鳥肉類", "若どり・主品目", "にわとり", "むね　皮なし　生")),
    ("＜穀類＞ ［こむぎ］ 薄力粉　1等", ("穀類", "こむぎ", None, "薄力粉　1等")),
    ("えんばく　オートミール", (None, None, "えんばく", "オートミール")),
    ("＜魚類＞　（あじ類）　まあじ　生", ("魚類", None, "（あじ類）", "まあじ　生")),
    ("こめ　［甲］　中　［乙］　生", (None, "甲］　中　［乙", "こめ", "生")),
    ("こめ", (None, None, "こめ", None)),
]


@pytest.mark.parametrize("name,expected", HIERARCHY)
def test_name_hierarchy(spark, name, expected):
    df = spark.createDataFrame([(name,)], "food_name string")
    p = names.hierarchy(F.col("food_name"))
    row = df.select(*[p[k].alias(k) for k in ("category", "subcategory", "base_name", "detail")]).first()
    assert tuple(row) == expected


def test_name_path_and_facets(spark):
    df = spark.createDataFrame([("＜穀類＞ ［こむぎ］ 薄力粉　1等",),
                                ("＜鳥肉類＞　にわとり　［若どり・主品目］　むね　皮なし　生",)], "n string")
    p = names.path_parts(F.col("n"))
    rows = df.select(*[p[k].alias(k) for k in ("subgroup", "category", "item")]).collect()
    assert tuple(rows[0]) == ("穀類", "薄力粉", "1等")
    assert tuple(rows[1]) == ("鳥肉類", "むね", "皮なし　生")
    f = names.facets(F.col("n"))
    row = df.select(*[f[k].alias(k) for k in ("category", "subcategory", "subgroup", "base_name")]).collect()[1]
    assert tuple(row) == ("鳥肉類", "", "若どり・主品目", "にわとり むね 皮なし 生")
    legacy = names.legacy_metadata(F.col("n"))
    row = df.select(legacy["item_a"].alias("i")).collect()[1]
    assert row["i"] == "皮なし"


PORTIONS = [
    ("1004", "format", 1), ("1004:1,", "format", 2), ("1004:x", "amount", 1),
    ("0:1", "unknown_food", 1), ("0:1,1004", "format", 2), ("1004:100,12004:60", "ok", None),
    ("", "format", 1), ("01004:5", "unknown_food", 1), ("1004:-5,1004:0", "ok", None),
]


def test_validate_portions(spark):
    specs = spark.createDataFrame([(i, s) for i, (s, _, _) in enumerate(PORTIONS)], "meal_id long, spec string")
    master = spark.createDataFrame([("1004",), ("12004",)], "food_number string")
    got = {r["meal_id"]: (r["status"], r["bad_pos"]) for r in meals.validate_portions(specs, master).collect()}
    for i, (_, status, pos) in enumerate(PORTIONS):
        assert got[i] == (status, pos), PORTIONS[i]


def _snapshot(spark):
    # Invented foods and facts for the meal calculation.
    master = spark.createDataFrame([("1004",), ("12004",)], "food_number string")
    facts = spark.createDataFrame(
        [("1004", "ENERC_KCAL", "main", 350.0), ("12004", "ENERC_KCAL", "main", 142.0),
         ("1004", "PROT-", "main", 13.7), ("12004", "PROT-", "main", 12.2),
         ("1004", "PROT-", "amino1", 99.0), ("1004", "UNDEFINED", "main", 5.0)],
        "food_number string, tag string, table_id string, value double")
    defs = spark.createDataFrame([("ENERC_KCAL", "エネルギー", "kcal"), ("PROT-", "たんぱく質", "g")],
                                 "tag string, label_jp string, unit string")
    return master, facts, defs


def test_meal_totals_example(spark):
    master, facts, defs = _snapshot(spark)
    specs = spark.createDataFrame(
        [(1, "1004:100,12004:60", None), (2, "1004:50,1004:50", "main"), (3, "1004:10", "Main"),
         (4, "1004:0", None)], "meal_id long, spec string, table_param string")
    got = {(r["meal_id"], r["tag"]): r["value"]
           for r in meals.meal_totals(specs, master, facts, defs).collect()}
    assert got[(1, "ENERC_KCAL")] == 435.2
    assert got[(1, "PROT-")] == 21.02
    assert got[(2, "ENERC_KCAL")] == 350.0
    assert not any(k[0] == 3 for k in got)
    assert got[(4, "PROT-")] == 0.0
    assert (1, "UNDEFINED") not in got


def test_meal_key_panel_rounds_half_up(spark):
    master, facts, defs = _snapshot(spark)
    specs = spark.createDataFrame([(1, "1004:100,12004:60", None)], "meal_id long, spec string, table_param string")
    got = {r["tag"]: (r["position"], r["value"]) for r in meals.meal_key_panel(specs, master, facts, defs).collect()}
    assert got == {"ENERC_KCAL": (1, 435.2), "PROT-": (2, 21.0)}
