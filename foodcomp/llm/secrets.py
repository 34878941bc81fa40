"""A scan for credentials in every version of every document, without scanning twice.

A ledger records, by digest of the text and version of a rule, what the rule found.
Only texts that the ledger lacks under some rule are scanned; what the ledger holds
in the end is joined back to all documents with those texts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foodcomp.llm.common import free_name

FOUND = "blob binary, rule string, found array<struct<start:bigint,end:bigint>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose ``group`` must have ``least`` characters. A changed rule needs a new ``version``."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: In the order in which spans that start together are listed. A run of hexadecimal digits
#: or capitals is matched whole or not at all, so their least length is in the pattern.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("pem", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)


def matches(text: Column, rule: Rule) -> Column:
    """For each of the rule's matches, in order: the characters before it, those in it, and
    whether it is long enough. A last element covers what follows them."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    hits = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    tested = hits if rule.group == 0 else F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    zipped = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), F.transform(tested, lambda n: n >= rule.least).alias("good"))
    return F.when(text.rlike(rule.pattern), zipped)


def placed(matched: DataFrame) -> DataFrame:
    """The rows of a ledger for (blob, rule, matches). Running sums of what lies between the
    matches and in them give their places, so the work grows with their number only."""
    each = matched.select("blob", "rule", F.posexplode_outer("matches").alias("at", "m"))
    so_far = Window.partitionBy("blob", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    each = each.withColumn("end", F.sum(F.col("m.gap") + F.col("m.hit")).over(so_far))
    span = F.when(F.col("m.good"), F.struct((F.col("end") - F.col("m.hit")).alias("start"), "end"))
    return each.groupBy("blob", "rule").agg(F.array_sort(F.collect_list(span)).alias("found"))


def read_ledger(documents: DataFrame, ledger: str) -> DataFrame:
    """The ledger's rows; none if there is no ledger yet."""
    spark = documents.sparkSession
    try:
        return spark.read.schema(FOUND).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FOUND)


def scan(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text",
         into: str = "secrets") -> DataFrame:
    """``documents`` and a column, named by ``into``: an array of (start, kind, end), ordered
    by start and then by the order of ``rules``. Places count characters; ends are exclusive.

    ``ledger`` is a folder that later scans are given again: texts recorded there are not
    scanned again under the same version of a rule. Null counts as an empty text. Repeated
    rows and copies of a text are scanned once and all get its findings. A column with the
    name ``into`` is replaced. Two scans must not write to one ledger at the same time; if
    they do, findings stay right and some texts are recorded twice."""
    blob = free_name(documents, "_blob")
    addressed = documents.withColumn(blob, F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)))
    names = [r.name for r in rules]
    known = read_ledger(documents, ledger).where(F.col("rule").isin(names))
    done = known.groupBy("blob").agg(F.collect_set("rule").alias("done"))
    new = (addressed.select(F.col(blob).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text")).dropDuplicates(["blob"])
           .join(done, "blob", "left").where(F.coalesce(F.size("done"), F.lit(0)) < len(rules)))
    each = [F.when(~F.coalesce(F.array_contains("done", r.name), F.lit(False)),
                   F.struct(F.lit(r.name).alias("rule"), matches(F.col("text"), r).alias("matches"))) for r in rules]
    scanned = placed(new.select("blob", F.explode(F.array_compact(F.array(*each))).alias("one")).select("blob", "one.*"))
    scanned.write.mode("append").parquet(ledger)

    rank = F.array_position(F.lit(names), F.col("rule")).cast("int")
    held = (documents.sparkSession.read.schema(FOUND).parquet(ledger).where(F.col("rule").isin(names) & (F.size("found") > 0))
            .select("blob", F.explode(F.transform("found", lambda s: F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end")))).alias("span"))
            .groupBy("blob").agg(F.array_sort(F.collect_set("span")).alias("spans")))
    kinds = F.lit([r.kind for r in rules])
    named = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.element_at(kinds, s["rank"]).alias("kind"), s["end"].alias("end")))
    found = free_name(documents, "_found")
    held = held.select(F.col("blob").alias(blob + "2"), named.alias(found))
    none = F.array().cast("array<struct<start:bigint,kind:string,end:bigint>>")
    joined = addressed.join(held, F.col(blob) == F.col(blob + "2"), "left")
    return joined.withColumn(into, F.coalesce(F.col(found), none)).drop(blob, blob + "2", found)
