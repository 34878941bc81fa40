"""Allow and block rules for URLs, matched by hash.

A rule names a host, with all its subdomains, and the start of a path. Each URL is
expanded into the host suffixes and path prefixes that a rule could name. These meet
the rules on the first four bytes of their digests; whole digests confirm, and of
several rules the longest decides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foodcomp.llm.common import free_name

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``, up to the path and up to the query; else both are empty."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    return F.translate(host, CAPITALS, CAPITALS.lower()), F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def short_hash(digest: Column) -> Column:
    return F.substring(digest, 1, 4)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", into: str = "judged") -> DataFrame:
    """``pages`` and a column, named by ``into``: a struct of ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``rule``, a host followed by a path's start such as ``example.org/en/``,
    and ``verdict``. Where no rule fits, ``rule`` is null and the verdict is ``default``.
    Rules of the same text count once; if their verdicts differ, "block" wins. A null url or one
    without ``://`` has an empty host and path. Repeated URLs are matched once. A column with the
    name ``into`` is replaced."""
    where = free_name(pages, "_place")
    host, path = host_and_path(F.col(url))
    placed = pages.withColumn(where, F.struct(host.alias("host"), path.alias("path")))
    digest = F.unhex(F.sha2("rule", 256))
    split_at = F.locate("/", F.col("rule"))
    known = (rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
             .select("rule", "verdict", digest.alias("digest"), short_hash(digest).alias("short"),
                     F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
                     F.when(split_at > 0, F.length("rule") - split_at + 1).otherwise(0).alias("chars")))
    # how many labels and characters rules have: bounded by the length of a URL
    used = known.agg(F.collect_set("labels").alias("labels"), F.collect_set("chars").alias("chars")).first()
    labels, chars = F.lit(used.labels or [0]), F.lit(used.chars or [0])

    places = placed.select(F.col(where)["host"].alias("host"), F.col(where)["path"].alias("path")).where("host != ''").distinct()
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.filter(labels, lambda n: (n > 0) & (n <= F.size(parts))),
                           lambda n: F.array_join(F.slice(parts, -n, n), "."))
    prefixes = F.transform(F.filter(chars, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    wanted = (places.withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
              .withColumn("full", F.unhex(F.sha2(F.concat("suffix", "prefix"), 256)))
              .select("host", "path", "full", short_hash(F.col("full")).alias("short")))
    best = (wanted.join(known, "short").where("full = digest").groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best")))
    hit = free_name(pages, "_hit")
    best = best.select(F.struct("host", "path", "best.rule", "best.verdict").alias(hit))
    joined = placed.join(best, (F.col(where)["host"] == F.col(hit)["host"]) & (F.col(where)["path"] == F.col(hit)["path"]), "left")
    out = F.struct(F.col(where)["host"].alias("host"), F.col(where)["path"].alias("path"), F.col(hit)["rule"].alias("rule"),
                   F.coalesce(F.col(hit)["verdict"], F.lit(default)).alias("verdict"))
    return joined.withColumn(into, out).drop(where, hit)
