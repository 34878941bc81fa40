"""Queries without an exact SQL statement, checked against brute force:
least-squares energy factors, quantile rank bounds, the repeatable sample and
the approximate distinct-key count."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from foodcomp.operators import catalog
from foodcomp.plans import jobs


def test_energy_factors_match_numpy_lstsq(spark, sf001):
    master = jobs.merge_food_master(spark, sf001).select("food_number", "group_code").toPandas()
    facts = jobs.dedupe_facts(spark, sf001).where(
        (F.col("table_id") == "main") & F.col("tag").isin("ENERC_KCAL", "PROT-", "FAT-", "CHOAVLDF-")).toPandas()
    wide = facts.pivot_table(index="food_number", columns="tag", values="value", aggfunc="first").reset_index()
    rows = wide.merge(master, on="food_number").dropna(subset=["ENERC_KCAL", "PROT-", "FAT-", "CHOAVLDF-"])
    rows = rows[(rows["ENERC_KCAL"] > 0) & (rows["PROT-"] >= 0) & (rows["FAT-"] >= 0) & (rows["CHOAVLDF-"] >= 0)]
    expect = {}
    for code, g in rows.groupby(rows["group_code"].fillna("<null>")):
        x = g[["PROT-", "FAT-", "CHOAVLDF-"]].to_numpy()
        y = g["ENERC_KCAL"].to_numpy()
        if len(g) < 3 or np.linalg.matrix_rank(x) < 3:
            continue
        k, *_ = np.linalg.lstsq(x, y, rcond=None)
        expect[code] = (len(g), *k, float(np.sqrt(np.mean((y - x @ k) ** 2))))
    got = {(r["group_code"] or "<null>"): (r["n"], r["k_protein"], r["k_fat"], r["k_carb"], r["rmse"])
           for r in jobs.fit_energy_factors(spark, sf001).collect()}
    assert set(got) == set(expect)
    for code, e in expect.items():
        g = got[code]
        assert g[0] == e[0]
        assert np.allclose(g[1:4], e[1:4], rtol=1e-6, atol=1e-6)
        assert np.isclose(g[4], e[4], rtol=1e-5, atol=1e-6)


def test_quantiles_within_rank_bound(spark, sf001):
    facts = jobs.dedupe_facts(spark, sf001).toPandas()
    got = jobs.nutrient_value_quantiles(spark, sf001).toPandas()
    assert len(got) == facts.groupby(["table_id", "tag"]).ngroups
    for r in got.itertuples():
        vals = np.sort(facts[(facts.table_id == r.table_id) & (facts.tag == r.tag)]["value"].to_numpy())
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo, hi = q * n - 0.01 * n - 1, q * n + 0.01 * n + 1
            positions = np.nonzero(vals == v)[0] + 1
            assert any(lo <= p <= hi for p in positions), (r.table_id, r.tag, q)


def test_sample_is_repeatable_and_whole_rows(spark, sf001):
    a = jobs.sample_foods(spark, sf001, n=10, seed=3)
    b = jobs.sample_foods(spark, sf001, n=10, seed=3)
    c = jobs.sample_foods(spark, sf001, n=10, seed=4)
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(a.collect()) != sorted(c.collect())
    master = jobs.merge_food_master(spark, sf001).select(*a.columns)
    assert a.count() == 10 and a.exceptAll(master).count() == 0


def test_approx_active_keys_within_bound(spark, sf001):
    got = jobs.approx_active_keys(spark, sf001)
    log = jobs.request_log_ingest(spark, sf001)
    exact = log.groupBy("day").agg(F.count("*").alias("n"), F.count_distinct("api_key").alias("keys"))
    j = got.join(exact, "day").toPandas()
    assert len(j) == exact.count()
    assert (j["exact_requests"] == j["n"]).all()
    rel = (j["approx_keys"] - j["keys"]).abs() / j["keys"].clip(lower=1)
    assert (rel <= 0.05).all()
    assert (j.loc[j["keys"] < 100, "approx_keys"] == j.loc[j["keys"] < 100, "keys"]).all()
    assert isinstance(j, pd.DataFrame)


def test_energy_factors_of_nearly_proportional_foods(spark):
    """Invented foods: group 1 has a unique solution by a thousandth of a gram, group 2 has none."""
    foods = {"a": (1, 10, 20, 30), "b": (1, 10.001, 20, 30), "c": (1, 10, 20.001, 30),
             "d": (2, 10, 20, 30), "e": (2, 20, 40, 60), "f": (2, 1, 2, 3)}
    master = spark.createDataFrame([(n, str(g)) for n, (g, *_) in foods.items()], "food_number string, group_code string")
    facts = spark.createDataFrame(
        [(n, "main", tag, float(v)) for n, (_, p, f, c) in foods.items()
         for tag, v in (("PROT-", p), ("FAT-", f), ("CHOAVLDF-", c), ("ENERC_KCAL", round(4 * p + 9 * f + 4 * c, 6)))],
        "food_number string, table_id string, tag string, value double")
    fitted = catalog.fit_energy_factors(master, facts).collect()
    assert [(r.group_code, r.k_protein, r.k_fat, r.k_carb) for r in fitted] == [("1", 4.0, 9.0, 4.0)]
