"""Dietary patterns and food combinations on invented meals."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.fpm import FPGrowth

from foodcomp.operators import habits, meals
from foodcomp.plans import jobs
from foodcomp.plans.snapshot import Snapshot

GROUPS = {"1": "01", "2": "02", "3": None, "4": "01"}


def tables(spark, specs):
    """Foods 1 to 3 supply energy; food 4 has less than none."""
    master = spark.createDataFrame([(f, g, g, f"name {f}") for f, g in GROUPS.items()], "food_number string, group_code string, group_name string, food_name string")
    facts = spark.createDataFrame([(f, "ENERC_KCAL", "main", e) for f, e in zip("1234", [100.0, 50.0, 200.0, -10.0])], "food_number string, tag string, table_id string, value double")
    definitions = spark.createDataFrame([("ENERC_KCAL", "energy", "kcal")], "tag string, label_jp string, unit string")
    specs = spark.createDataFrame([(i, s, None) for i, s in enumerate(specs)], "meal_id long, spec string, table_param string")
    return specs, master, facts, definitions


@pytest.mark.parametrize("k,patterns", [(1, 1), (2, 2), (3, 3), (5, 4)])
def test_patterns_of_few_profiles(spark, k, patterns):
    """Four profiles; doubled amounts stay with theirs, and meals without energy or with a negative group go."""
    specs = ["1:100"] * 4 + ["1:200"] + ["2:100"] * 3 + ["3:50", "3:100"] + ["1:100,2:200"] + ["1:0", "4:100,2:100", "nonsense", "9:100"]
    found, shares = habits.dietary_patterns(*tables(spark, specs), k=k)
    rows = {r.meal_id: r for r in found.collect()}
    assert set(rows) == set(range(11)) and {r.pattern for r in rows.values()} == set(range(1, patterns + 1))
    assert rows[0].pattern == rows[4].pattern
    sizes = [sum(r.pattern == p for r in rows.values()) for p in range(1, patterns + 1)]
    assert sizes == sorted(sizes, reverse=True)
    described = shares.collect()
    assert {(r.pattern, r.meals) for r in described} == set(enumerate(sizes, 1)) and {r.group_code for r in described} == {None, "01", "02"}
    assert sum(r.share for r in described) == pytest.approx(patterns)
    if k == 5:
        assert max(r.distance for r in rows.values()) < 1e-9


def test_no_meals_have_no_patterns(spark):
    found, shares = habits.dietary_patterns(*tables(spark, ["nonsense"]))
    assert found.count() == shares.count() == 0
    assert habits.food_combinations(*tables(spark, ["nonsense"])[:2]).count() == 0


def test_patterns_of_the_table(spark, sf001, tmp_path):
    """Meals are as far from their pattern's mean as stated, and hardly any is nearer to another's."""
    found = {r.meal_id: r for r in jobs.dietary_patterns(spark, sf001, out=str(tmp_path / "patterns")).collect()}
    s = Snapshot(spark, sf001)
    profiles, groups = habits.energy_profiles(meals.meal_totals_by_group(s.t.meal_specs, s.master, s.facts, s.definitions))
    rows = profiles.collect()
    assert len(rows) == len(found) and {r.pattern for r in found.values()} == set(range(1, 9))
    x, own = np.array([r.profile for r in rows]), np.array([found[r.meal_id].pattern for r in rows])
    centres = np.array([x[own == p].mean(0) for p in range(1, 9)])
    away = np.sqrt(((x[:, None] - centres) ** 2).sum(2))
    mine = away[np.arange(len(x)), own - 1]
    assert np.allclose(mine, [found[r.meal_id].distance for r in rows])
    assert (away.min(1) < mine - 1e-9).mean() <= 0.01
    written = {(r.pattern, r.group_code): r.share for r in spark.read.parquet(str(tmp_path / "patterns")).collect()}
    assert np.allclose([[written[p, g] for g in groups] for p in range(1, 9)], centres)


def test_combinations(spark):
    """The pair 1,2 is in more meals than 1,2,3, so it stays; 1,3 and 2,3 are not."""
    specs = ["1:1,2:1,3:1"] * 3 + ["2:5,1:0,1:3"] * 2 + ["1:1"] * 5 + ["1:1,4:1"]
    found = {(r.foods, r.size, r.meals, r.cohesion, *r.food_names) for r in habits.food_combinations(*tables(spark, specs)[:2], min_meals=3).collect()}
    assert found == {("1,2", 2, 5, 5 / 11, "name 1", "name 2"), ("1,2,3", 3, 3, 3 / 11, "name 1", "name 2", "name 3")}


def test_more_meals_are_searched_by_more_tasks(spark, monkeypatch):
    """The trees of frequent sets stay small, as their number grows with the meals."""
    asked = []
    monkeypatch.setattr(habits, "TREE_MEALS", 1)
    monkeypatch.setattr(habits, "FPGrowth", lambda **given: asked.append(given["numPartitions"]) or FPGrowth(**given))
    found = habits.food_combinations(*tables(spark, ["1:1,2:1"] * 30)[:2]).collect()
    assert asked == [30] and [(r.foods, r.meals) for r in found] == [("1,2", 30)]
