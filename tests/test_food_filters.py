"""Each filter of the food list, and the settings of the ranking, on invented foods."""

from __future__ import annotations

import pytest

from foodcomp.operators import catalog, quality

FOODS = [("10", "01", "穀類", "こめ", "水稲", "＜穀類＞　こめ　Rice_1"), ("9", "01", "穀類", None, "こむぎ", "＜穀類＞　こむぎ"),
         ("2", "02", None, None, "いも", "いも rice 100%"), ("3", None, None, None, None, "なし")]


@pytest.fixture(scope="module")
def foods(spark):
    return spark.createDataFrame([(*f, "") for f in FOODS], "food_number string, group_code string, category string, subcategory string, base_name string, food_name string, group_name string")


@pytest.mark.parametrize("given,want", [
    ({}, {"10", "9", "2", "3"}), ({"group": "01"}, {"10", "9"}), ({"category": "穀類"}, {"10", "9"}), ({"subcategory": "こめ"}, {"10"}),
    ({"base_name": "いも"}, {"2"}), ({"q": "RICE"}, {"10", "2"}), ({"q": "rice_1"}, {"10", "2"}), ({"q": "e%1"}, {"10", "2"}),
    ({"group": "01", "q": "rice"}, {"10"}), ({"group": "", "category": None}, {"10", "9", "2", "3"}), ({"group": "03"}, set()),
])
def test_each_filter(foods, given, want):
    assert {r.food_number for r in catalog.filter_foods(foods, **given).collect()} == want


def test_unknown_filters_and_pages_are_refused(foods):
    with pytest.raises(TypeError):
        catalog.filter_foods(foods, colour="red")
    for wrong in ({"limit": 0}, {"limit": 501}, {"offset": -1}, {"limit": "5"}):
        with pytest.raises(ValueError):
            catalog.page_foods(foods, **wrong)
    page = catalog.page_foods(foods, limit=2, offset=1).orderBy("position").collect()
    assert [(r.position, r.food_number, r.total) for r in page] == [(2, "2", 4), (3, "3", 4)]


def test_ranking_in_both_orders(spark, foods):
    facts = spark.createDataFrame([("10", "FE", "main", 2.0, False), ("9", "FE", "main", 2.0, False), ("2", "FE", "main", 1.0, True), ("3", "FE", "amino1", 9.0, False)],
                                  "food_number string, tag string, table_id string, value double, estimated boolean")
    tags = spark.createDataFrame([("FE", "main", "鉄", "Iron", "mg")], "tag string, table_id string, label_jp string, label_en string, unit string")

    def ranked(**options):
        return [r.food_number for r in catalog.nutrient_ranking(foods, facts, tags, "FE", **options).orderBy("rank").collect()]

    assert ranked() == ["10", "9", "2"] and ranked(order="asc") == ["2", "10", "9"] and ranked(limit=1) == ["10"] and ranked(table="amino1") == ["3"]
    for wrong in ({"order": "up"}, {"limit": 0}, {"limit": 101}):
        with pytest.raises(ValueError):
            ranked(**wrong)


def test_matrix_has_every_food_and_tag(spark, foods):
    facts = spark.createDataFrame([("10", "FE", "main", 2.0), ("9", "FE", "amino1", 3.0)], "food_number string, tag string, table_id string, value double")
    rows = {r.food_number: r for r in quality.nutrient_matrix(foods, facts, ["FE", "ZN"]).collect()}
    assert set(rows) == {"10", "9", "2", "3"} and rows["10"]["FE"] == 2.0 and rows["9"]["FE"] is None and rows["10"]["ZN"] is None
