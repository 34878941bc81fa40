"""Redeliveries and time zones of the streams, and numbers of extreme size, on invented rows."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

from foodcomp.operators import meals, metering, search
from foodcomp.plans import exports
from foodcomp.plans.snapshot import Snapshot
from foodcomp.sources.tables import SCHEMAS
from foodcomp.streaming import quota, request_log

NIGHT = dt.datetime(2026, 10, 1, 23)


def _deliver(spark, folder, n, requests):
    """Write one file of (request_id, ts, received_at), all with one invented key."""
    rows = [{"request_id": i, "ts": ts, "received_at": at, "authorization": "Bearer k"} for i, ts, at in requests]
    names = SCHEMAS["api_requests"].names
    spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS["api_requests"]).coalesce(
        1).write.parquet(f"{folder}/in/part-{n}")


def _meter(spark, root, keys):
    q = quota.start_quota_stream(quota.request_stream(spark, f"{root}/in/*"), keys, f"{root}/out", f"{root}/state")
    q.awaitTermination()


def test_redelivery_after_forty_days_counts_once(spark):
    root, keys = tempfile.mkdtemp(), spark.createDataFrame([("k", "free")], "api_key string, plan string")
    later = NIGHT + dt.timedelta(days=40)
    for n, requests in enumerate([[(1, NIGHT, NIGHT)], [(1, NIGHT, later), (2, later, later)]]):
        _deliver(spark, root, n, requests)
        _meter(spark, root, keys)
        request_log.start_log_ingest(request_log.log_file_stream(spark, f"{root}/in/*"), f"{root}/log",
                                     f"{root}/log_state").awaitTermination()
    decisions = quota.read_decisions(spark, f"{root}/out").collect()
    assert sorted((r["request_id"], r["decision"]) for r in decisions) == [(1, "admitted"), (2, "admitted")]
    assert sorted(r["request_id"] for r in request_log.read_log(spark, f"{root}/log").collect()) == [1, 2]


def test_limit_holds_in_another_time_zone(spark, monkeypatch):
    monkeypatch.setitem(metering.PLAN_LIMITS, "free", 2)
    root, keys = tempfile.mkdtemp(), spark.createDataFrame([("k", "free")], "api_key string, plan string")
    half = NIGHT + dt.timedelta(minutes=30)
    for n, requests in enumerate([[(1, NIGHT, NIGHT), (2, NIGHT, NIGHT)], [(3, half, half)]]):
        _deliver(spark, root, n, requests)
    with monkeypatch.context() as m:
        m.setenv("TZ", "Asia/Tokyo")
        time.tzset()
        _meter(spark, root, keys)
    time.tzset()
    got = {r["request_id"]: r["decision"] for r in quota.read_decisions(spark, f"{root}/out").collect()}
    assert got == {1: "admitted", 2: "admitted", 3: "rejected"}


def test_meal_totals_of_extreme_numbers(spark):
    master = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "food_number string, food_name string")
    facts = spark.createDataFrame([("1", "T", "main", 2e10), ("2", "T", "main", 4e-9), ("3", "T", "main", 0.25)],
                                  "food_number string, tag string, table_id string, value double")
    defs = spark.createDataFrame([("T", "t", "g")], "tag string, label_jp string, unit string")
    specs = spark.createDataFrame([(1, "1:100"), (2, "2:100000000000"), (3, "3:50"), (4, "1:100,3:50")],
                                  "meal_id long, spec string")
    got = {r["meal_id"]: r["value"] for r in meals.meal_totals(specs, master, facts, defs).collect()}
    assert got == {1: 2e10, 2: 4.0, 3: 0.13, 4: 20000000000.13}


def test_search_returns_as_many_foods_as_asked(spark):
    master = spark.createDataFrame([(f"{i:04d}", "rice", "rice", None) for i in range(300)],
                                   "food_number string, food_name string, base_name string, category string")
    queries = spark.createDataFrame([(1, "rice", 250), (2, "%", 150), (3, "rice", None)],
                                    "query_id long, query string, limit_param int")
    found = search.keyword_search(queries, master).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == {1: 250, 2: 150, 3: 20}


def test_one_nested_document_per_food(spark, sf001):
    docs = exports.nested_documents(Snapshot(spark, sf001)).select("food_number", "nutrients").collect()
    assert len(docs) == len({d["food_number"] for d in docs}) > 0
    cells = [c for d in docs for c in (d["nutrients"] or {}).values()]
    assert all(c["value"] == 0 for c in cells if c["text"] in ("Tr", "(Tr)"))
    assert any(c["text"].startswith("(") and c["value"] for c in cells)
    assert not any(c["text"] == "-" for c in cells)
