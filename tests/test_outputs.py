"""Writers read back: snapshot publishing, JSON Lines, dictionaries, the
incremental request-log ingest."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from foodcomp.operators import ingest, metering, quality
from foodcomp.plans import exports, jobs, publish
from foodcomp.plans.snapshot import Snapshot
from foodcomp.sources.tables import Tables
from foodcomp.streaming import request_log


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="foodcomp-test-out-")


def test_snapshot_publish_round_trip(spark, sf001):
    root = _fresh()
    snap = Snapshot(spark, sf001)
    first = publish.publish_snapshot(snap, root)
    second = publish.publish_snapshot(snap, root)
    assert publish.latest_run(spark, root) in (first, second)
    a = publish.read_snapshot(spark, root, first)
    b = publish.read_snapshot(spark, root, second)
    facts = snap.facts
    got = a["food_nutrients"].select(*facts.columns)
    assert got.exceptAll(facts).count() == 0 and facts.exceptAll(got).count() == 0
    assert a["tables"].count() == 11
    for name in publish.CORE_TABLES:
        cols = a[name].columns
        assert a[name].exceptAll(b[name].select(*cols)).count() == 0
    assert os.path.isdir(os.path.join(root, "runs", first, "food_nutrients", "table_id=main"))


def test_jsonl_foods_in_key_order(spark, sf001):
    out = os.path.join(_fresh(), "x")
    snap = Snapshot(spark, sf001)
    exports.export_jsonl(snap, out)
    back = exports.read_foods_jsonl(spark, out).orderBy("line_no").collect()
    keys = [r["food_number"] for r in back]
    assert keys == sorted(keys, key=lambda k: k.encode())
    assert [r["line_no"] for r in back] == list(range(1, len(back) + 1))
    assert len(back) == snap.winners.count()
    with open(next(os.path.join(out, "foods", f) for f in sorted(os.listdir(os.path.join(out, "foods")))
                   if f.endswith(".json")), encoding="utf-8") as fh:
        line = fh.readline()
    assert "\\u" not in line and '"index_number"' in line


def test_dictionary_round_trip(spark, sf001):
    out = os.path.join(_fresh(), "d")
    s = Snapshot(spark, sf001)
    headers = ingest.header_merge(s.sheet_rows, s.layouts)
    exports.write_dictionaries(headers, out)
    back = exports.read_dictionaries(spark, out)
    expect = headers.where(F.col("component_id").isNotNull()
                           & ~F.col("component_id").isin(exports.RESERVED_DICTIONARY_IDS)).select(
        "path", "col_idx", "component_id", "unit")
    assert back.exceptAll(expect).count() == 0 and expect.exceptAll(back).count() == 0


def test_request_log_stream_equals_batch(spark, sf001):
    root = _fresh()
    t = Tables(spark, sf001)
    raw = t.api_requests.withColumn("_half", (F.col("request_id") % 2).cast("int"))
    for h in (0, 1):
        raw.where(F.col("_half") == h).drop("_half").write.parquet(f"{root}/in/part-{h}")
        q = request_log.start_log_ingest(request_log.log_file_stream(spark, f"{root}/in/*"),
                                         f"{root}/out", f"{root}/ckpt")
        q.awaitTermination()
    got = request_log.read_log(spark, f"{root}/out")
    exp = metering.request_log(t.api_requests)
    cols = exp.columns
    assert got.select(*cols).exceptAll(exp).count() == 0
    assert exp.exceptAll(got.select(*cols)).count() == 0


def test_every_named_job_builds(spark, sf0001):
    for name in ["dedupe_facts", "merge_food_master", "meal_totals", "hybrid_search", "quality_summary",
                 "quota_decisions"]:
        assert getattr(jobs, name)(spark, sf0001).count() >= 0


def test_jobs_on_published_snapshot_equal_raw(spark, sf001):
    root = _fresh()
    publish.publish_snapshot(Snapshot(spark, sf001), root)
    for job in (jobs.meal_totals, jobs.food_profile, jobs.hybrid_search, jobs.quality_issues):
        served, raw = job(spark, sf001, snapshot_root=root), job(spark, sf001)
        assert Counter(map(str, served.collect())) == Counter(map(str, raw.collect())), job.__name__
    rejects = publish.read_snapshot(spark, root)["rejects"]
    assert Counter(map(str, rejects.collect())) == Counter(map(str, jobs.ingest_rejects(spark, sf001).collect()))

    out = os.path.join(root, "issues")
    errors = jobs.quality_summary(spark, sf001, snapshot_root=root).first()["errors"]
    with pytest.raises(jobs.AuditFailed) if errors else nullcontext():
        jobs.audit(spark, sf001, out=out, snapshot_root=root)
    assert quality.quality_summary(spark.read.parquet(out)).first()["errors"] == errors
