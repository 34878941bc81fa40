"""Search stages against brute-force evaluation on invented foods and queries."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from foodcomp.operators import search

ALPHABET = ["あ", "い", "う", "類", "A", "b", "c", "％", " ", "　", "1"]


def like_contains(text: str | None, pattern: str) -> bool:
    if text is None:
        return False
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    t, p = text.translate(fold), pattern.translate(fold)
    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in p)
    return re.search(rx, t, re.S) is not None


def _foods(spark, n=60, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        name = "".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 8)))
        base = None if i % 7 == 0 else name[: rnd.randint(1, len(name))]
        cat = None if i % 3 else rnd.choice(["穀類", "Abc", "いう"])
        rows.append((f"{i:03d}", name, base, cat))
    return spark.createDataFrame(rows, "food_number string, food_name string, base_name string, category string"), rows


QUERIES = ["あ", "い う", "%", "_", "__", "a%c", "A", "類", "％", "1_", "zz", "う%あ", "b_", "", "　"]


def test_keyword_search_matches_brute_force(spark):
    master, rows = _foods(spark)
    queries = spark.createDataFrame([(i, q, 3 if i % 2 else None) for i, q in enumerate(QUERIES)],
                                    "query_id long, query string, limit_param int")
    got = {}
    for r in search.keyword_search(queries, master).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["food_number"], r["total"]))
    for i, q in enumerate(QUERIES):
        limit = 3 if i % 2 else 20
        hits = sorted(fn for fn, name, base, cat in rows
                      if any(like_contains(x, q) for x in (name, base, cat)))[:limit]
        expect = [(k + 1, fn, len(hits)) for k, fn in enumerate(hits)]
        assert sorted(got.get(i, [])) == expect, q


def test_token_search_requires_every_token(spark):
    # Invented token postings.
    postings = spark.createDataFrame(
        [("salmon", "1"), ("grilled", "1"), ("salmon", "2"), ("鮭", "3"), ("grilled", "3")],
        "token string, food_number string")
    queries = spark.createDataFrame([(1, "Grilled SALMON"), (2, "salmon"), (3, "!!"), (4, "鮭 grilled")],
                                    "query_id long, query string")
    got = {}
    for r in search.token_search(queries, postings).collect():
        got.setdefault(r["query_id"], []).append(r["food_number"])
    assert got == {1: ["1"], 2: ["1", "2"], 4: ["3"]}


def test_hybrid_words_stage(spark):
    master = spark.createDataFrame(
        [("1", "さけ　焼き", None, None), ("2", "さけ", None, None), ("3", "ます", None, None)],
        "food_number string, food_name string, base_name string, category string")
    aliases = spark.createDataFrame([("2", "焼き魚"), ("3", "trout")], "food_number string, alias string")
    postings = search.search_tokens(master, aliases)
    queries = spark.createDataFrame([(1, "焼 さけ", None), (2, "trout", None), (3, "zzz", None),
                                     (4, "さけ", 1)], "query_id long, query string, limit_param int")
    rows = search.hybrid_search(queries, master, postings, aliases).collect()
    got = {}
    for r in rows:
        got.setdefault(r["query_id"], []).append((r["stage"], r["rank"], r["food_number"]))
    assert sorted(got[1]) == [("words", 1, "1"), ("words", 2, "2")]
    assert got[2] == [("token", 1, "3")]
    assert got[3] == [("not_found", 0, None)]
    assert got[4] == [("like", 1, "1")]


def test_synonym_and_compound_aliases(spark):
    # Invented dictionary: two terms of one name with 3 and 2 synonyms.
    master = spark.createDataFrame([("1004", "えんばく　オートミール", "穀類")],
                                   "food_number string, food_name string, group_name string")
    synonyms = spark.createDataFrame(
        [("えんばく", "燕麦"), ("えんばく", "オーツ"), ("えんばく", "oat"),
         ("オートミール", "oatmeal"), ("オートミール", "粥")], "term string, synonym string")
    matches = search.term_matches(master, synonyms)
    aliases = {r["alias"] for r in search.build_aliases(master, matches, synonyms).collect()}
    compounds = {r["alias"] for r in search.compound_aliases(matches, synonyms).collect()}
    assert len(compounds) == 12
    assert "燕麦粥" in compounds and "粥燕麦" in compounds
    assert {"えんばく オートミール", "えんばくオートミール", "穀類", "oatmeal", "燕麦"} <= aliases
    assert "粥" not in aliases
