"""Request metering: a daily per-key quota over API request logs.

Rules: a request without a key is ``anonymous`` and never counted; a key
missing from the key table is ``invalid``; otherwise, within (key, UTC day),
requests in (ts, request_id) order are ``admitted`` while fewer than the
plan's limit were admitted before, else ``rejected``.

Because rejections do not count, the admitted requests of a (key, day) are
simply its first ``limit`` requests. Ranking every request of a key-day in
one window would put a hot key's whole day into one task, so the ranking is
done in two levels: requests are counted per (key, day, time bucket) — a
partially aggregated shuffle — and a window over those small counts gives
each bucket the number of earlier requests (its offset). A request's place
is then its bucket's offset and its rank within the bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foodcomp.functions.text import ustrip
from foodcomp.plans.ordering import with_global_row_number
from foodcomp.sources.tables import utc

# Daily request limits per plan; any other plan text gets DEFAULT_LIMIT.
PLAN_LIMITS = {"free": 100, "developer": 10_000, "pro": 100_000, "admin": 999_999_999}
DEFAULT_LIMIT = 100
STANDARD_PLANS = list(PLAN_LIMITS)
BEARER = "Bearer "
MICROS = 1_000_000


def plan_limit(plan: Column | str) -> Column:
    p = F.col(plan) if isinstance(plan, str) else plan
    expr = F.lit(DEFAULT_LIMIT).cast("long")
    for name, limit in reversed(PLAN_LIMITS.items()):
        expr = F.when(p == name, F.lit(limit).cast("long")).otherwise(expr)
    return expr


def bearer_key(authorization: Column | str) -> Column:
    """Key of an ``Authorization: Bearer <key>`` header (case-sensitive scheme);
    null for any other scheme, an empty key or no header."""
    a = F.col(authorization) if isinstance(authorization, str) else authorization
    key = F.nullif(ustrip(F.replace(a, F.lit(BEARER), F.lit(""))), F.lit(""))
    return F.when(a.startswith(BEARER), key)


def request_log(api_requests: DataFrame, day: str | None = None) -> DataFrame:
    """Clean request log: one row per request_id (earliest delivery), UTC day, key.

    Redeliveries share every column but ``received_at``, so keeping the row
    with the smallest ``received_at`` per id is a partial aggregation. With
    ``day`` given, the ``ts`` range filter is pushed into the scan first.
    """
    src = api_requests.where(F.col("request_id").isNotNull() & F.col("ts").isNotNull())
    if day is not None:
        start = F.to_timestamp_ntz(F.lit(day))
        src = src.where((F.col("ts") >= start) & (F.col("ts") < start + F.expr("INTERVAL 1 DAY")))
    first = src.groupBy("request_id").agg(
        F.min(F.struct("received_at", "ts", "authorization", "endpoint")).alias("r"))
    return first.select(
        "request_id", utc("r.ts").alias("ts"), F.to_date(F.col("r.ts")).alias("day"),
        utc("r.received_at").alias("received_at"), bearer_key(F.col("r.authorization")).alias("api_key"),
        F.col("r.endpoint").alias("endpoint"))


def rejected_log_rows(api_requests: DataFrame) -> DataFrame:
    """Quarantine: log rows that cannot be metered (no request_id or no ts)."""
    return api_requests.where(F.col("request_id").isNull() | F.col("ts").isNull())


def key_table(api_keys: DataFrame) -> DataFrame:
    return api_keys.select("api_key", "plan", plan_limit("plan").alias("limit"))


def admit_in_order(keyed: DataFrame, api_keys: DataFrame, order_ts: str = "ts",
                   admitted_before: DataFrame | None = None, bucket_seconds: int = 60) -> DataFrame:
    """Decide keyed requests (columns request_id, api_key, day and ``order_ts``):
    within each (api_key, day), in (``order_ts``, request_id) order, the first
    ``limit - admitted_before`` are admitted, the rest rejected; unknown keys are
    invalid. ``admitted_before`` (api_key, day, admitted) carries counts from
    earlier input, as a stream's state does."""
    bucket = F.floor(F.unix_micros(order_ts) / (bucket_seconds * MICROS))
    keyed = keyed.withColumn("bucket", bucket)
    counts = keyed.groupBy("api_key", "day", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("api_key", "day").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.join(key_table(api_keys), "api_key", "left").withColumn(
        "offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if admitted_before is not None:
        counts = counts.join(admitted_before.select("api_key", "day", "admitted"), ["api_key", "day"],
                             "left").withColumn("offset", F.col("offset") + F.coalesce("admitted", F.lit(0)))
    j = keyed.join(counts, ["api_key", "day", "bucket"])
    known = F.col("plan").isNotNull()
    # rows are ranked within their bucket, where the join has put them; only a bucket that straddles the limit needs it
    within = Window.partitionBy("api_key", "day", "bucket").orderBy(order_ts, "request_id")
    ranked = j.withColumn("place", F.row_number().over(within))
    decision = (F.when(~known, "invalid")
                .when(F.col("offset") + F.col("n") <= F.col("limit"), "admitted")
                .when(F.col("offset") >= F.col("limit"), "rejected")
                .when(F.col("offset") + F.col("place") <= F.col("limit"), "admitted")
                .otherwise("rejected"))
    return ranked.select("request_id", "api_key", "day", F.when(known, F.col("plan")).alias("plan"), decision.alias("decision"))


def quota_decisions(log: DataFrame, api_keys: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Decision per logged request: admitted, rejected, invalid or anonymous."""
    keyed = log.where(F.col("api_key").isNotNull()).select("request_id", "api_key", "day", "ts")
    anonymous = log.where(F.col("api_key").isNull()).select(
        "request_id", "api_key", "day", F.lit(None).cast("string").alias("plan"),
        F.lit("anonymous").alias("decision"))
    return admit_in_order(keyed, api_keys, "ts", bucket_seconds=bucket_seconds).unionByName(anonymous)


def quota_usage(log_of_day: DataFrame, api_keys: DataFrame) -> DataFrame:
    """Per key: masked key, plan, limit and admitted requests on the log's day.

    Admitted requests of a key-day are its first ``limit`` requests, so the
    count is ``least(requests, limit)``; no ranking is needed."""
    used = log_of_day.where(F.col("api_key").isNotNull()).groupBy("api_key").agg(
        F.count("*").alias("requests"))
    k = api_keys.withColumn("limit", plan_limit("plan")).join(used, "api_key", "left")
    # Newest key first: number by (-created_at, api_key) over key ranges, not
    # in one task (the key table grows with the customer base).
    k = k.withColumn("_newest_first", -F.unix_micros(utc("created_at")))
    k = with_global_row_number(k, ["_newest_first", "api_key"], name="position")
    return k.select(
        "position",
        F.concat(F.lit("..."), F.right(F.col("api_key"), F.lit(4))).alias("key_hint"),
        "plan", "limit",
        F.least(F.coalesce("requests", F.lit(0)), F.col("limit")).cast("long").alias("requests_on_day"),
        "label", "email", utc("created_at").alias("created_at"))


def daily_quota_summary(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("day", "plan", "decision").agg(
        F.count("*").alias("requests"), F.count_distinct("api_key").alias("keys"))


def endpoint_daily_usage(log: DataFrame) -> DataFrame:
    return log.groupBy("day", "endpoint").agg(
        F.count("*").alias("requests"), F.count_distinct("api_key").alias("keyed_callers"),
        F.count_if(F.col("api_key").isNull()).alias("anonymous"))


def approx_active_keys(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct calling keys per day from mergeable HLL sketches (partial
    aggregation, fixed memory per day). At lg_k 14 the standard error is about
    0.8%; small days stay exact because the sketch keeps a plain list of
    coupons until it fills."""
    return log.groupBy("day").agg(
        F.count("*").alias("exact_requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg("api_key", lg_k)).alias("approx_keys"))


def late_request_summary(log: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return log.groupBy("day").agg(
        F.count("*").alias("requests"),
        F.count_if(delay > lateness_seconds * MICROS).alias("late_requests"),
        F.max(delay).alias("_d")).select(
        "day", "requests", "late_requests",
        F.expr(f"_d div {MICROS}").cast("long").alias("max_delay_seconds"))


def key_activity_audit(log: DataFrame, api_keys: DataFrame) -> DataFrame:
    used = log.where(F.col("api_key").isNotNull()).groupBy("api_key").agg(
        F.count("*").alias("requests"), F.min("ts").alias("first_use"), F.max("ts").alias("last_use"))
    k = api_keys.select("api_key", "plan", utc("created_at").alias("created_at"),
                        F.lit(True).alias("_known"))
    j = k.join(used, "api_key", "full_outer")
    known = F.col("_known").isNotNull()
    return j.select(
        "api_key", known.alias("known"), "plan",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"), "first_use", "last_use",
        F.when(known & F.col("first_use").isNotNull(), F.col("first_use") < F.col("created_at"))
        .alias("used_before_created"),
        F.when(known, ~F.coalesce(F.col("plan").isin(STANDARD_PLANS), F.lit(False)))
        .alias("nonstandard_plan"))
