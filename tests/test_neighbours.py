"""Joins that find neighbours, against a comparison of all pairs of invented rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from foodcomp.operators import spelling


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_near_texts(spark):
    """Two letters and lengths up to 14, so that many pairs are near; one letter is outside the basic plane."""
    draw = random.Random(5)
    some = ["".join(draw.choice("あ😀") for _ in range(draw.randint(0, 14))) for _ in range(250)]
    texts, known = sorted(set(some[:100])), sorted(set(some[100:]))
    found = spelling.near_texts(spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame([(t,) for t in known], "folded string"))
    want = {(a, b, d) for a in texts for b in known if a and (d := edits(a, b)) <= len(a) // 3}
    assert len(want) > 300 and {tuple(r) for r in found.collect()} == want


def test_suggestions(spark):
    aliases = spark.createDataFrame([("1", "トマト"), ("2", "トマト"), ("3", "トマ ト"), ("1", "ポテト"), ("2", "Tomato"), ("2", "tomato"), ("4", "　 ")], "food_number string, alias string")
    queries = spark.createDataFrame([("ﾄﾏﾄ",), ("トマト",), ("ＴＯＭＡＴＯ",), ("tomatoooo",), (" ",), ("xy",), ("ﾄﾏﾄ",)], "query string")
    found = {}
    for r in spelling.spelling_suggestions(queries, aliases, k=3).orderBy("query", "rank").collect():
        found.setdefault(r["query"], []).append((r["rank"], r.suggestion, r.distance, r.foods))
    tomato = [(1, "トマト", 0, 2), (2, "トマ ト", 0, 1)]
    assert found == {"ﾄﾏﾄ": tomato, "トマト": tomato, "ＴＯＭＡＴＯ": [(1, "Tomato", 0, 1), (2, "tomato", 0, 1)],
                     "tomatoooo": [(1, "Tomato", 3, 1), (2, "tomato", 3, 1)]}
