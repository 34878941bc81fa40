"""Catalogue queries over the published snapshot: filtering, paging, profiles,
rankings, counts and per-group statistics.

Each function takes the snapshot frames it needs (``master`` foods, ``facts``,
``definitions``) and returns a DataFrame; none collects data to the driver.
Top-k uses ``orderBy().limit()`` (TakeOrderedAndProject) or a window with a
rank filter, which Spark turns into a per-partition group limit before the
shuffle.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foodcomp.functions.text import contains_pattern

FOOD_FILTERS = ("group", "category", "subcategory", "base_name", "q")
PAGE_LIMIT_RANGE = (1, 500)
RANKING_LIMIT_RANGE = (1, 100)


def _given(v) -> bool:
    return v is not None and v != ""


def food_filter(group: str | None = None, category: str | None = None,
                subcategory: str | None = None, base_name: str | None = None,
                q: str | None = None) -> Column:
    """AND of the given filters; null food columns never match a given filter.

    ``q`` is a LIKE pattern matched as 'contains' (``%`` and ``_`` wildcards, no
    escape, A-Z folded)."""
    cond = F.lit(True)
    for column, value in (("group_code", group), ("category", category),
                          ("subcategory", subcategory), ("base_name", base_name)):
        if _given(value):
            cond = cond & F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    if _given(q):
        cond = cond & F.coalesce(contains_pattern(F.col("food_name"), F.lit(q)), F.lit(False))
    return cond


def filter_foods(master: DataFrame, **filters) -> DataFrame:
    return master.where(food_filter(**filters))


def page_foods(master: DataFrame, limit: int = 50, offset: int = 0, **filters) -> DataFrame:
    """One page of filtered foods in binary food_number order with the unpaged total."""
    lo, hi = PAGE_LIMIT_RANGE
    if not isinstance(limit, int) or not lo <= limit <= hi:
        raise ValueError(f"limit must be within {lo}..{hi}")
    if not isinstance(offset, int) or offset < 0:
        raise ValueError("offset must be 0 or more")
    filtered = filter_foods(master, **filters)
    total = filtered.select(F.count("*")).scalar()
    page = filtered.orderBy("food_number").offset(offset).limit(limit)
    # The page holds at most `limit` rows, so numbering it in one partition is cheap.
    pos = F.row_number().over(Window.orderBy("food_number")) + F.lit(offset)
    return page.select(pos.cast("long").alias("position"), "food_number", "food_name",
                       "group_code", total.alias("total"))


def list_nutrient_defs(definitions: DataFrame, table: str | None = None) -> DataFrame:
    """Definitions ordered by (table_id, tag), optionally of one table, numbered, with count.

    Definitions are one row per tag, a dimension bounded by the tag vocabulary."""
    d = definitions if not _given(table) else definitions.where(F.col("table_id") == table)
    count = d.select(F.count("*")).scalar()
    pos = F.row_number().over(Window.orderBy("table_id", "tag"))
    return d.select(pos.cast("long").alias("position"), "tag", "table_id", "label_jp", "label_en",
                    "unit", count.alias("count"))


def lookup_nutrient_defs(requests: DataFrame, definitions: DataFrame) -> DataFrame:
    """Look up requested tags (column ``tag``) case-sensitively; unknown tags are
    flagged with ``found = false`` instead of failing."""
    req = requests.select("tag").distinct()
    d = definitions.select("tag", "table_id", "label_jp", "label_en", "unit",
                           F.lit(True).alias("_hit"))
    j = req.join(d, "tag", "left")
    return j.select("tag", F.col("_hit").isNotNull().alias("found"), "table_id", "label_jp",
                    "label_en", "unit")


def food_profile(master: DataFrame, facts: DataFrame, definitions: DataFrame,
                 table: str | None = None) -> DataFrame:
    """Every food with its facts, labels and units, sorted by (table_id, tag)."""
    f = facts if not _given(table) else facts.where(F.col("table_id") == table)
    labelled = f.join(definitions.select("tag", "label_jp", "unit"), "tag")
    per_food = labelled.groupBy("food_number").agg(F.array_sort(F.collect_list(F.struct(
        "table_id", "tag", "label_jp", "unit", "value", "estimated"))).alias("_n"))
    j = master.select("food_number", "food_name", "group_name").join(per_food, "food_number", "left")
    empty = F.array().cast("array<struct<table_id:string,tag:string,label_jp:string,unit:string,"
                           "value:double,estimated:boolean>>")
    return j.select("food_number", "food_name", "group_name",
                    F.coalesce(F.col("_n"), empty).alias("nutrients"))


def group_counts(master: DataFrame) -> DataFrame:
    return master.groupBy("group_code").agg(F.min("group_name").alias("group_name"),
                                             F.count("*").alias("food_count"))


def nutrient_ranking(master: DataFrame, facts: DataFrame, definitions: DataFrame, tag: str,
                     table: str = "main", limit: int = 20, order: str = "desc") -> DataFrame:
    """Foods ranked by one nutrient of one table; ties by food_number.

    Bad parameters raise ``ValueError``; so does a tag that is not defined
    (checked with a one-row lookup)."""
    lo, hi = RANKING_LIMIT_RANGE
    if not isinstance(limit, int) or not lo <= limit <= hi:
        raise ValueError(f"limit must be within {lo}..{hi}")
    if order not in ("desc", "asc"):
        raise ValueError("order must be 'desc' or 'asc'")
    if not tag or definitions.where(F.col("tag") == tag).limit(1).count() == 0:
        raise ValueError(f"unknown nutrient tag: {tag!r}")
    cand = facts.where((F.col("tag") == tag) & (F.col("table_id") == table)).join(
        master.select("food_number", "food_name", "group_name"), "food_number")
    v = F.col("value").desc() if order == "desc" else F.col("value").asc()
    top = cand.orderBy(v, F.col("food_number").asc()).limit(limit)
    rank = F.row_number().over(Window.orderBy(v, F.col("food_number").asc()))
    return top.select(rank.cast("int").alias("rank"), "food_number", "food_name", "group_name",
                      "value", "estimated")


def rank_all_nutrients(master: DataFrame, facts: DataFrame, definitions: DataFrame,
                       k: int = 10) -> DataFrame:
    """Top k foods of every (table_id, tag) in one pass, with label and unit."""
    cand = facts.join(master.select("food_number", "food_name"), "food_number")
    w = Window.partitionBy("table_id", "tag").orderBy(F.col("value").desc(), F.col("food_number"))
    top = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    labels = definitions.select("tag", "label_jp", "unit")
    return top.join(labels, "tag", "left").select(
        "table_id", "tag", F.col("rank").cast("int"), "food_number", "food_name", "value",
        "label_jp", "unit")


def records_per_table(facts: DataFrame) -> DataFrame:
    return facts.groupBy("table_id").agg(F.count("*").alias("records"))


def dataset_stats(master: DataFrame, definitions: DataFrame, facts: DataFrame,
                  layouts: DataFrame) -> DataFrame:
    """One-row overview: foods, tags, facts, estimated facts and share, source tables."""
    fs = facts.agg(F.count("*").alias("facts"), F.count_if("estimated").alias("estimated_facts"))
    foods = master.select(F.count("*")).scalar()
    tags = definitions.select(F.count("*")).scalar()
    tables = layouts.select(F.transform(F.array_sort(F.collect_list(F.struct("priority", "table_id"))),
                                        lambda s: s["table_id"])).scalar()
    pct = F.when(F.col("facts") > 0,
                 F.round(F.col("estimated_facts").cast("decimal(20,0)") * 100 / F.col("facts"), 1)
                 .cast("double"))
    return fs.select(foods.alias("foods"), tags.alias("nutrient_tags"), "facts", "estimated_facts",
                     pct.alias("estimated_pct"), tables.alias("tables"))


def sample_foods(master: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """A repeatable uniform sample of ``n`` foods: the n smallest seeded hashes."""
    h = F.xxhash64(F.lit(seed), F.col("food_number"))
    return (master.orderBy(h, F.col("food_number")).limit(n)
            .select("food_number", "food_name", "category", "subcategory", "base_name", "detail"))


def group_nutrient_means(master: DataFrame, facts: DataFrame) -> DataFrame:
    """Per (group_code, tag) of the main table: fact count, mean, min and max."""
    f = facts.where(F.col("table_id") == "main").join(master.select("food_number", "group_code"),
                                                       "food_number")
    return f.groupBy("group_code", "tag").agg(
        F.count("*").alias("foods"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def nutrient_value_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per (table_id, tag), mergeable sketches
    so the cost stays linear in the facts; ``accuracy`` 10,000 bounds the rank error
    at 0.01% of n."""
    return facts.groupBy("table_id", "tag").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", 0.5, accuracy).alias("p50"),
        F.percentile_approx("value", 0.95, accuracy).alias("p95"))


def exact_factors(sums: list[Decimal]) -> list[float] | None:
    """The solution of the normal equations by Cramer's rule, or None unless it is unique."""
    pp, pf, pc, ff, fc, cc, pe, fe, ce = map(Fraction, sums)

    def det3(a, b, c):
        return (a[0] * (b[1] * c[2] - b[2] * c[1]) - a[1] * (b[0] * c[2] - b[2] * c[0])
                + a[2] * (b[0] * c[1] - b[1] * c[0]))

    p, f, c, e = (pp, pf, pc), (pf, ff, fc), (pc, fc, cc), (pe, fe, ce)
    det = det3(p, f, c)
    return [float(d / det) for d in (det3(e, f, c), det3(p, e, c), det3(p, f, e))] if det else None


def fit_energy_factors(master: DataFrame, facts: DataFrame, min_rows: int = 3) -> DataFrame:
    """Per food group, least-squares energy factors of protein, fat and available
    carbohydrate (no intercept), from main-table facts.

    The normal equations need only nine sums per group, so the fit is one
    aggregation. The sums are exact decimals (of values below 10^12, to six places), and so is
    the solution of the 3×3 system: only groups without a unique one are omitted,
    however close to proportional their foods are."""
    wanted = ["ENERC_KCAL", "PROT-", "FAT-", "CHOAVLDF-"]
    f = facts.where((F.col("table_id") == "main") & F.col("tag").isin(wanted))
    wide = f.groupBy("food_number").pivot("tag", wanted).agg(F.first("value"))
    rows = (wide.join(master.select("food_number", "group_code"), "food_number")
            .where((F.col("ENERC_KCAL") > 0) & (F.col("PROT-") >= 0) & (F.col("FAT-") >= 0)
                   & (F.col("CHOAVLDF-") >= 0)))
    p, fa, c, e = F.col("PROT-"), F.col("FAT-"), F.col("CHOAVLDF-"), F.col("ENERC_KCAL")
    xp, xf, xc, xe = (x.cast("decimal(18,6)") for x in (p, fa, c, e))
    sums = [F.sum(a * b) for a, b in ((xp, xp), (xp, xf), (xp, xc), (xf, xf), (xf, xc), (xc, xc), (xp, xe), (xf, xe), (xc, xe))]
    s = rows.groupBy("group_code").agg(F.count("*").alias("n"), F.array(*sums).alias("sums"))
    factors = F.udf(exact_factors, "array<double>")
    solved = (s.where(F.col("n") >= min_rows).select("group_code", "n", factors("sums").alias("k")).where(F.col("k").isNotNull())
              .select("group_code", "n", *[F.col("k")[i].alias(k) for i, k in enumerate(("k_protein", "k_fat", "k_carb"))]))
    # Residuals in a second pass (one row per group on the small side) rather
    # than from expanded sums, which lose precision by cancellation.
    resid = e - (F.col("k_protein") * p + F.col("k_fat") * fa + F.col("k_carb") * c)
    coef = solved.withColumnRenamed("group_code", "_g")
    fit = rows.join(coef, rows["group_code"].eqNullSafe(coef["_g"])).groupBy("_g").agg(
        F.first("n").alias("n"), F.first("k_protein").alias("k_protein"),
        F.first("k_fat").alias("k_fat"), F.first("k_carb").alias("k_carb"),
        F.sqrt(F.avg(resid * resid)).alias("rmse")).withColumnRenamed("_g", "group_code")
    return fit.select("group_code", "n", "k_protein", "k_fat", "k_carb", "rmse")
