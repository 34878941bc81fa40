"""Fingerprints, whitening and conversation repair against direct versions of their rules.

All texts, vectors and conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from foodcomp.llm import fingerprints, jobs, repair, whitening


def likeness(a, b):
    a, b = (set(re.findall(fingerprints.PARAGRAPH, t or "")) for t in (a, b))
    return 1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1.0


def test_likeness_of_versions(spark, odd_texts):
    """Odd texts, and versions of a long one that differ in few or in thousands of lines."""
    lines = [f"line number {i}" for i in range(3000)]
    pairs = [(r.text, s.text) for r in odd_texts.collect() for s in odd_texts.limit(4).collect()]
    pairs += [("\n".join(lines), "\n".join(lines[n:] + lines[:5] + ["new"])) for n in (0, 1, 20, 500, 3000)]
    rows = spark.createDataFrame([(i, a, b, 1) for i, (a, b) in enumerate(pairs)], "id int, one string, two string, fingerprints int")
    found = fingerprints.compare(rows, "one", {"two": "two"}).select("one", "two", "fingerprints.*").toDF("a", "b", "print_a", "print_b", "near").collect()
    assert len(found) == len(pairs)
    for r in found:
        assert r.near == pytest.approx(likeness(r.a, r.b))
        assert r.a != r.b or r.print_a == r.print_b
        assert len(r.print_a) == 512
    assert len({r.print_a for r in found}) > 8


def test_small_tables_fail_and_larger_ones_succeed(spark):
    rows = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(200)), lambda i: F.xxhash64(i)).alias("a"), F.array().cast("array<bigint>").alias("b"))
    few, many = F.slice("a", 1, 3), F.col("a")
    r = rows.select(fingerprints.recovered(few, F.col("b"), F.lit(0)).alias("few"), fingerprints.recovered(many, F.col("b"), F.lit(0)).alias("failed"),
                    fingerprints.differing(F.col("b"), many).alias("many"), "a").first()
    assert sorted(r.few) == sorted(r.a[:3]) and r.failed is None and sorted(r.many) == sorted(r.a)


def test_no_texts_and_no_conversations(spark):
    none = spark.createDataFrame([], "doc_id long, text string, edited string, next string")
    assert jobs.version_fingerprints(none).count() == 0
    report, turns = repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == turns.count() == repair.digests(turns).count() == 0
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, vector array<bigint>")).count() == 0


def check_whitened(out, vectors, components):
    x = np.array([v for _, v in vectors])
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    centred = (fit * n - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = (x * n - total) / n @ axes[:, :components] / np.sqrt(values[:components])
    got = out.orderBy("vec_id", "component").toPandas()
    assert len(got) == len(x) * components and (got.n == n).all() and (got.identity_error < 1e-6).all()
    assert (got.deviation.to_numpy().reshape(-1, components) == ((x * n - total) ** 2).sum(1)[:, None]).all()
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(-1, components)), np.abs(want), atol=1e-8)
    assert np.allclose(got.explained[:components], values[:components] / values.sum())


def test_whitening(spark, monkeypatch):
    """Copies, nulls, several blocks and partial sums, and an offset that dwarfs the variance."""
    monkeypatch.setattr(whitening, "BLOCK", 8)
    monkeypatch.setattr(whitening, "BLOCKS", 2)
    draw = np.random.default_rng(3)
    x = (draw.normal(size=(100, 6)) @ draw.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    vectors = [(i, x[i % 80].tolist()) for i in range(100)]
    odd = [(200, None), (201, [1, None, 3, 4, 5, 6]), (202, [])]
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors + odd], "vec_id long, vector array<bigint>, n int")
    check_whitened(whitening.whiten(table, components=4), vectors, 4)


def test_spaces_of_other_lengths_and_without_variance(spark):
    rows = [(1, [5, 5]), (2, [5, 7]), (3, [5, 9]), (4, [1]), (5, [1]), (6, [1, 2, 1 << 62]), (7, [1, 2, -(1 << 62)])]
    out = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<bigint>")).collect()
    assert sorted((r.vec_id, r.component) for r in out) == [(1, 1), (2, 1), (3, 1), (6, 1), (7, 1)]
    assert {r.vec_id: r.deviation for r in out if r.vec_id < 4} == {1: 36, 2: 0, 3: 36}
    assert all(r.deviation is None for r in out if r.vec_id > 5)


def test_fixed_point(spark):
    rows = spark.createDataFrame([(1, [0.5, -0.01]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, None), (5, [1e300, -1e300])], "id int, e array<double>")
    found = {r.id: r.x for r in rows.select("id", whitening.fixed_point("e", 64, 1000).alias("x")).collect()}
    assert found == {1: [1032, 999], 2: None, 3: None, 4: None, 5: [2**62 + 1000, 1000 - 2**62]}


def brute_repair(turns, faults):
    """The least (cost, letters) of all ways to edit, with up to two inserts."""
    found = []

    def go(i, cost, letters, out, inserts):
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", out):
            found.append((cost, letters))
        if inserts < 2:
            for r in "ua":
                go(i, cost + 5, letters + "I", out + r, inserts + 1)
        if i < len(turns):
            go(i + 1, cost + 2, letters + "D", out, inserts)
            if faults[i] not in "bd":
                extra = 5 * (faults[i] == "t")
                if turns[i] != "x":
                    go(i + 1, cost + extra, letters + "K", out + turns[i], inserts)
                for r in "ua":
                    go(i + 1, cost + extra + 1, letters + "R", out + r, inserts)

    go(0, 0, "", "", 0)
    return min(found)


@pytest.mark.parametrize("stretch", [1, 2, 256])
def test_cheapest_repair(monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    draw = random.Random(stretch)
    for _ in range(150):
        n = draw.randint(0, 5)
        turns, faults = ("".join(draw.choice(c) for _ in range(n)) for c in ("suuaax", "    bdt"))
        cost, audit, left = repair.cheapest(turns, faults)
        assert (cost, audit) == brute_repair(turns, faults)
        assert re.fullmatch("(s?(ua)+)?", "".join(r for _, r in left))


def test_inserts_where_they_are_cheap(monkeypatch):
    monkeypatch.setitem(repair.COST, "I", 1)
    assert repair.cheapest("suua", "    ") == (1, "KKIKK", [(0, "s"), (1, "u"), (None, "a"), (2, "u"), (3, "a")])
    assert repair.cheapest("s", " ") == (2, "D", [])


def test_long_conversation_equals_one_stretch(monkeypatch):
    draw = random.Random(7)
    turns, faults = ("".join(draw.choice(c) for _ in range(900)) for c in ("suuaax", "    bdt"))
    found = repair.cheapest(turns, faults)
    monkeypatch.setattr(repair, "STRETCH", 1000)
    assert repair.cheapest(turns, faults) == found


def test_repair_of_odd_rows(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "tool", "Done."), (1, None, None, None),
            (2, 5, "user", " \t\n"), (None, 1, "user", "What?"), (None, 2, "assistant", "This breaks o"), (3, 1, "user", "Yes!"), (3, 2, "assistant", "No.")]
    messages = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, row int")
    report, turns = repair.repair(messages)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {1: (2, 1, 1, 0, 3, 5, "DKKDR"), 2: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 1, 0, 4, "DD"), 3: (0, 0, 0, 0, 0, 0, "KK")}
    kept = [(r.conv_id, r.role, r.text) for r in turns.orderBy("conv_id", "place").collect()]
    assert kept == [(1, "system", "Be kind."), (1, "user", "Hi."), (1, "assistant", "Done."), (3, "user", "Yes!"), (3, "assistant", "No.")]
    everything = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 9)], "conv_id long")
    out = {r.conv_id: r for r in jobs.repaired_conversations(messages, everything).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert sorted(out) == [1, 2, 3, 9] and out[2].repaired_sha256 == nothing and tuple(out[9])[1:] == (0,) * 6 + ("", nothing)
    assert out[3].repaired_sha256 == hashlib.sha256(b"user:Yes!\nassistant:No.").hexdigest()
