"""How nutrients are added up within meals."""

from __future__ import annotations

import re

import pytest

from foodcomp.operators import meals
from tests.test_habits import tables

SPECS = ["1:100,2:50,1:1", "4:10", "9:1", "3:99999999999999"]


@pytest.mark.parametrize("query", [meals.meal_totals, meals.meal_key_panel, meals.meal_totals_by_group, meals.meal_reports])
def test_no_task_groups_by_meal_and_nutrient(spark, query):
    """Such a table has a row for each nutrient of each meal, which outgrows a task's memory."""
    plan = query(*tables(spark, SPECS))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Aggregate\(keys?=\[[^\]]*meal_id#[^\]]*\btag#", plan)


def test_sums_by_group_with_repeats_and_huge_amounts(spark):
    """Repeated foods add up, and an amount beyond the decimals is added as a double."""
    got = {(r.meal_id, r.group_code): r.value for r in meals.meal_totals_by_group(*tables(spark, SPECS)).collect()}
    assert got == {(0, "01"): 101.0, (0, "02"): 25.0, (1, "01"): -1.0, (3, None): 199999999999998.0}
