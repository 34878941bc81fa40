"""Data-quality audit of the published snapshot.

The main-table checks read one wide frame (a pivot of the few tags they need,
one row per food), so each check is a filter over it rather than a query per
food. All thresholds are strict comparisons and are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASS_TAGS = ["WATER", "PROT-", "FAT-", "CHOCDF-", "ASH"]
ENERGY_TAGS = ["ENERC_KCAL", "PROT-", "FAT-", "CHOAVLDF-"]
ZERO_ENERGY_MACROS = ["PROT-", "FAT-", "CHOCDF-"]
OUTLIER_TAGS = ["ENERC_KCAL", "PROT-", "FAT-", "WATER"]
# Energy factors (kcal per g) of protein, fat and available carbohydrate.
ENERGY_FACTORS = {"PROT-": 4.0, "FAT-": 9.0, "CHOAVLDF-": 4.0}
ISSUE_COLUMNS = ["check_name", "severity", "food_number", "food_name", "table_id", "tag",
                 "observed", "expected"]


def nutrient_matrix(master: DataFrame, facts: DataFrame, tags: list[str],
                    table: str = "main") -> DataFrame:
    """One row per master food, one column per requested tag of ``table``; null
    where the food has no fact."""
    f = facts.where((F.col("table_id") == table) & F.col("tag").isin(tags))
    wide = f.groupBy("food_number").pivot("tag", tags).agg(F.first("value"))
    return master.select("food_number", "food_name").join(wide, "food_number", "left")


def check_negative_values(master: DataFrame, facts: DataFrame, definitions: DataFrame,
                          home_table_only: bool = False) -> DataFrame:
    neg = facts.where(F.col("value") < 0)
    d = definitions.select("tag", F.col("table_id").alias("_home"), "label_jp")
    j = neg.join(d, "tag").join(master.select("food_number", "food_name"), "food_number")
    if home_table_only:
        j = j.where(F.col("table_id") == F.col("_home"))
    return j.select("food_number", "food_name", "table_id", "tag", "label_jp",
                    F.lit("negative_value").alias("check_name"), F.lit("ERROR").alias("severity"),
                    F.col("value").alias("observed"))


def check_mass_balance(master: DataFrame, facts: DataFrame, warn: float = 5.0,
                       error: float = 10.0) -> DataFrame:
    m = nutrient_matrix(master, facts, MASS_TAGS)
    total = sum((F.col(t) for t in MASS_TAGS[1:]), F.col(MASS_TAGS[0]))
    gap = F.round(F.abs(F.col("total") - 100), 9)  # sums of decimals such as 105 are not exact in binary
    sev = F.when(gap > error, "ERROR").when(gap > warn, "WARNING")
    out = m.withColumn("total", total).withColumn("severity", sev)
    return out.where(F.col("severity").isNotNull()).select(
        "food_number", "food_name", F.lit("mass_balance").alias("check_name"), "severity",
        F.col("total").alias("observed"), F.lit(100.0).alias("expected"))


def check_energy_consistency(master: DataFrame, facts: DataFrame, warn: float = 0.2,
                             error: float = 0.5) -> DataFrame:
    m = nutrient_matrix(master, facts, ENERGY_TAGS)
    calc = sum((F.col(t) * k for t, k in ENERGY_FACTORS.items()), F.lit(0.0))
    complete = F.col("ENERC_KCAL").isNotNull() & F.col("PROT-").isNotNull() \
        & F.col("FAT-").isNotNull() & F.col("CHOAVLDF-").isNotNull()
    m = m.where(complete).withColumn("calc", calc).where(
        (F.col("ENERC_KCAL") != 0) & (F.col("calc") != 0))
    ratio = F.abs(F.col("ENERC_KCAL") - F.col("calc")) / F.col("calc")
    m = m.withColumn("ratio", ratio)
    exact = F.round("ratio", 9)
    sev = F.when(exact > error, "ERROR").when(exact > warn, "WARNING")
    return m.withColumn("severity", sev).where(F.col("severity").isNotNull()).select(
        "food_number", "food_name", F.lit("energy_consistency").alias("check_name"), "severity",
        F.col("ENERC_KCAL").alias("observed"), F.col("calc").alias("expected"), "ratio")


def check_zero_energy(master: DataFrame, facts: DataFrame) -> DataFrame:
    m = nutrient_matrix(master, facts, ["ENERC_KCAL", *ZERO_ENERGY_MACROS])
    any_macro = F.lit(False)
    for t in ZERO_ENERGY_MACROS:
        any_macro = any_macro | F.coalesce(F.col(t) > 0, F.lit(False))
    return m.where((F.col("ENERC_KCAL") == 0) & any_macro).select(
        "food_number", "food_name", F.lit("zero_energy_with_macros").alias("check_name"),
        F.lit("ERROR").alias("severity"))


def check_estimated_share(facts: DataFrame, threshold: float = 50.0) -> DataFrame:
    g = facts.groupBy("table_id").agg(F.count("*").alias("total"),
                                      F.count_if("estimated").alias("estimated"))
    pct = F.round(F.col("estimated").cast("decimal(20,0)") * 100 / F.col("total"), 1).cast("double")
    g = g.withColumn("pct", pct)
    return g.select("table_id", "total", "estimated", "pct",
                    F.when(F.col("pct") > threshold, "INFO").alias("severity"))


def check_outliers(master: DataFrame, facts: DataFrame, k: float = 5.0) -> DataFrame:
    f = facts.where((F.col("table_id") == "main") & F.col("tag").isin(OUTLIER_TAGS))
    stats = f.groupBy("tag").agg(F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd"))
    stats = stats.where(F.col("sd") > 0).select("tag", (F.col("mu") + k * F.col("sd")).alias("threshold"))
    j = f.join(stats, "tag").where(F.col("value") > F.col("threshold"))
    j = j.join(master.select("food_number", "food_name"), "food_number")
    return j.select("food_number", "food_name", "tag", F.lit("outlier").alias("check_name"),
                    F.lit("WARNING").alias("severity"), F.col("value").alias("observed"),
                    F.col("threshold").alias("expected"))


def _issue(df: DataFrame, table_id=None, tag=None, observed=None, expected=None) -> DataFrame:
    def c(v, typ):
        return F.lit(None).cast(typ) if v is None else (F.col(v) if isinstance(v, str) else v)
    return df.select("check_name", "severity", "food_number", "food_name",
                     c(table_id, "string").alias("table_id"), c(tag, "string").alias("tag"),
                     c(observed, "double").alias("observed"), c(expected, "double").alias("expected"))


def quality_issues(master: DataFrame, facts: DataFrame, definitions: DataFrame) -> DataFrame:
    """All findings of the six checks in one table."""
    main = F.lit("main")
    share = check_estimated_share(facts).where(F.col("severity") == "INFO").select(
        F.lit("high_estimated_ratio").alias("check_name"), "severity", F.lit("-").alias("food_number"),
        F.concat(F.lit("テーブル:"), F.col("table_id")).alias("food_name"), "table_id",
        F.col("pct").alias("observed"))
    parts = [
        _issue(check_negative_values(master, facts, definitions), table_id="table_id", tag="tag",
               observed="observed"),
        _issue(check_mass_balance(master, facts), table_id=main, observed="observed",
               expected="expected"),
        _issue(check_energy_consistency(master, facts), table_id=main, observed="observed",
               expected="expected"),
        _issue(check_zero_energy(master, facts), table_id=main),
        _issue(share, table_id="table_id"),
        _issue(check_outliers(master, facts), table_id=main, tag="tag", observed="observed",
               expected="expected"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def issue_detail_view(issues: DataFrame) -> DataFrame:
    """ERROR and WARNING findings ordered by check and severity."""
    return issues.where(F.col("severity").isin("ERROR", "WARNING")).orderBy(
        "check_name", "severity", "food_number", "table_id", "tag")


def quality_summary(issues: DataFrame) -> DataFrame:
    """Counts per severity and the pass/fail gate (fails only on errors)."""
    s = issues.agg(F.count_if(F.col("severity") == "ERROR").alias("errors"),
                   F.count_if(F.col("severity") == "WARNING").alias("warnings"),
                   F.count_if(F.col("severity") == "INFO").alias("infos"),
                   F.count("*").alias("total"))
    return s.withColumn("passed", F.col("errors") == 0)


def reconcile_with_source(clean_rows: DataFrame, master: DataFrame) -> DataFrame:
    """Cross-check every main-table source row against the published foods:
    ``missing`` (no such food), ``name_mismatch`` (different or null name),
    ``bad_base_name`` (base name empty or not inside the name) or ``pass``."""
    src = clean_rows.where(F.col("table_id") == "main").select(
        "path", "row_idx", "food_number", F.col("food_name").alias("source_name"))
    m = master.select("food_number", F.col("food_name").alias("_name"), F.col("base_name").alias("_base"),
                      F.lit(True).alias("_found"))
    j = src.join(m, "food_number", "left")
    same_name = F.coalesce(F.col("_name") == F.col("source_name"), F.lit(False))
    base_ok = (F.col("_base").isNotNull() & (F.col("_base") != "")
               & F.coalesce(F.instr(F.col("_name"), F.col("_base")) > 0, F.lit(False)))
    status = (F.when(F.col("_found").isNull(), "missing").when(~same_name, "name_mismatch")
              .when(~base_ok, "bad_base_name").otherwise("pass"))
    return j.select("path", "row_idx", "food_number", "source_name", status.alias("status"))


def reconcile_counts(reconciled: DataFrame) -> DataFrame:
    """Rows per reconciliation status."""
    return reconciled.groupBy("status").agg(F.count("*").alias("rows"))
