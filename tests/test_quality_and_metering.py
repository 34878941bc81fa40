"""Threshold boundaries of the audit checks and the quota rule, on invented rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from foodcomp.operators import catalog, metering, quality


def _master(spark, n):
    return spark.createDataFrame([(str(i), f"food{i}") for i in range(n)], "food_number string, food_name string")


def _facts(spark, rows):
    return spark.createDataFrame(rows, "food_number string, tag string, table_id string, value double, estimated boolean")


def test_mass_balance_boundaries(spark):
    totals = [105.0, 105.5, 110.0, 110.5]
    rows = []
    for i, total in enumerate(totals):
        rows += [(str(i), "WATER", "main", total - 4, False)] + [
            (str(i), t, "main", 1.0, False) for t in ("PROT-", "FAT-", "CHOCDF-", "ASH")]
    rows += [("4", "WATER", "main", 50.0, False)]
    got = {r["food_number"]: r["severity"] for r in
           quality.check_mass_balance(_master(spark, 5), _facts(spark, rows)).collect()}
    assert got == {"1": "WARNING", "2": "WARNING", "3": "ERROR"}


def test_energy_consistency_boundaries(spark):
    rows = []
    for i, kcal in enumerate([120.0, 121.0, 150.0, 151.0, 0.0]):
        rows += [(str(i), "ENERC_KCAL", "main", kcal, False), (str(i), "PROT-", "main", 25.0, False),
                 (str(i), "FAT-", "main", 0.0, False), (str(i), "CHOAVLDF-", "main", 0.0, False)]
    got = {r["food_number"]: r["severity"] for r in
           quality.check_energy_consistency(_master(spark, 5), _facts(spark, rows)).collect()}
    assert got == {"1": "WARNING", "2": "WARNING", "3": "ERROR"}


def test_zero_energy(spark):
    rows = [("0", "ENERC_KCAL", "main", 0.0, False), ("0", "PROT-", "main", 1.0, False),
            ("1", "ENERC_KCAL", "main", 0.0, False), ("1", "PROT-", "main", 0.0, False),
            ("2", "PROT-", "main", 5.0, False)]
    got = [r["food_number"] for r in quality.check_zero_energy(_master(spark, 3), _facts(spark, rows)).collect()]
    assert got == ["0"]


def test_estimated_share_rounds_before_threshold(spark):
    rows = [(str(i), "T", "a", 1.0, i < 5004) for i in range(10000)]
    rows += [(str(i), "T", "b", 1.0, i < 5006) for i in range(10000)]
    got = {r["table_id"]: (r["pct"], r["severity"]) for r in
           quality.check_estimated_share(_facts(spark, rows)).collect()}
    assert got == {"a": (50.0, None), "b": (50.1, "INFO")}


def test_outliers_upper_tail_only(spark):
    rows = [(str(i), "FAT-", "main", 0.0, False) for i in range(26)] + [("26", "FAT-", "main", 100.0, False)]
    rows += [(str(i), "WATER", "main", 100.0, False) for i in range(26)] + [("26", "WATER", "main", 0.0, False)]
    got = [(r["food_number"], r["tag"]) for r in
           quality.check_outliers(_master(spark, 27), _facts(spark, rows)).collect()]
    assert got == [("26", "FAT-")]


def test_quota_example_limit_two(spark):
    t0 = dt.datetime(2026, 10, 1, 8)
    log = spark.createDataFrame(
        [(1, t0, "k"), (2, t0 + dt.timedelta(hours=1), "k"), (3, t0 + dt.timedelta(hours=2), "k"),
         (4, t0 + dt.timedelta(days=1), "k"), (5, t0, None), (6, t0, "nope")],
        "request_id long, ts timestamp, api_key string").withColumn("day", F.to_date("ts"))
    # Plan text with no limit of its own gets the default; patch the limit for the example.
    keys = spark.createDataFrame([("k", "free")], "api_key string, plan string")
    original = dict(metering.PLAN_LIMITS)
    metering.PLAN_LIMITS["free"] = 2
    try:
        got = {r["request_id"]: r["decision"] for r in metering.quota_decisions(log, keys).collect()}
    finally:
        metering.PLAN_LIMITS.clear()
        metering.PLAN_LIMITS.update(original)
    assert got == {1: "admitted", 2: "admitted", 3: "rejected", 4: "admitted", 5: "anonymous", 6: "invalid"}


def test_bearer_key_parsing(spark):
    # Invented header values.
    headers = [("Bearer nk_1", "nk_1"), ("Bearer  nk_1 ", "nk_1"), ("bearer nk_1", None),
               ("Token nk_1", None), ("Bearer ", None), ("", None), (None, None)]
    df = spark.createDataFrame([(h,) for h, _ in headers], "a string")
    got = [r["k"] for r in df.select(metering.bearer_key("a").alias("k")).collect()]
    assert got == [k for _, k in headers]


def test_page_order_is_binary(spark):
    master = spark.createDataFrame([(k, k, "01") for k in ["2001", "1001", "10010", "10001"]],
                                   "food_number string, food_name string, group_code string")
    page = catalog.page_foods(master, limit=3, offset=0)
    rows = page.orderBy("position").collect()
    assert [r["food_number"] for r in rows] == ["10001", "1001", "10010"]
    assert {r["total"] for r in rows} == {4}
    assert catalog.page_foods(master, limit=3, offset=10).count() == 0


def test_requests_are_read_once_to_count_and_once_to_decide(spark):
    """Thirty requests of one key in each of five minutes, and a limit of 100 that is reached within the fourth."""
    keys = spark.createDataFrame([("a", "free")], "api_key string, plan string")
    requests = spark.range(150).select(F.col("id").alias("request_id"), F.lit("a").alias("api_key"), F.lit(dt.date(2024, 5, 1)).alias("day"),
                                       F.timestamp_seconds(1_714_521_600 + 2 * F.col("id")).alias("ts"))
    decided = metering.admit_in_order(requests, keys)
    assert {r.request_id for r in decided.where("decision = 'admitted'").collect()} == set(range(100)) and decided.count() == 150
    assert decided._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 2
