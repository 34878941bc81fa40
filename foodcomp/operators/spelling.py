"""Suggestions for search texts that found nothing: the closest known aliases.

Texts are compared folded: full and half width, case and white space don't count. An
alias qualifies if few enough edits lead to it from the text. Comparing every text with
every alias is avoided by a segment index: cut a text into one segment more than the
edits allowed, and at least one stays intact. Segment i can have moved by at most i
characters, since the segments before it must hold the edits that moved it; counted from
the end of both strings, the same holds for those after it. So texts meet aliases in an
equi-join on a segment and its place, and only those pairs are measured.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: A text of n characters allows n // SHARE edits, so its segments have up to SHARE characters.
SHARE = 3


@F.arrow_udf(StringType())
def fold(texts: pa.Array) -> pa.Array:
    """Compatibility form, lower case, no white space. Spark has no Unicode normalisation of its own."""
    return pa.array([None if t is None else "".join(unicodedata.normalize("NFKC", t).lower().split()) for t in texts.to_pylist()], pa.string())


def segments(n: Column) -> Column:
    """(i, at, size) of the segments of a text of ``n`` characters: n // SHARE + 1 of nearly equal size."""
    parts = F.floor(n / SHARE).cast("int") + 1
    size, longer = F.floor(n / parts).cast("int"), n % parts
    return F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.struct(
        i.alias("i"), (i * size + F.greatest(i - parts + longer, F.lit(0))).alias("at"),
        (size + (i >= parts - longer).cast("int")).alias("size")))


def indexed(aliases: DataFrame) -> DataFrame:
    """(segment, at, folded, m): every run of up to SHARE characters of each folded alias, with its place.
    Single characters are segments of short texts only, and those have short aliases."""
    m = F.length("folded")
    sizes = F.when(m <= SHARE + 1, F.sequence(F.lit(1), F.least(m, F.lit(SHARE)))).otherwise(F.sequence(F.lit(2), F.lit(SHARE)))
    runs = aliases.where(m > 0).select("folded", m.alias("m"), F.explode(sizes).alias("size"))
    runs = runs.select("folded", "m", "size", F.explode(F.sequence(F.lit(0), F.col("m") - F.col("size"))).alias("at"))
    return runs.select(F.substr("folded", F.col("at") + 1, F.col("size")).alias("segment"), "at", "folded", "m")


def near_texts(texts: DataFrame, aliases: DataFrame) -> DataFrame:
    """(text, folded, distance) of every distinct ``text`` and every alias ``folded`` within reach, both folded."""
    n = F.length("text")
    own = texts.where(n > 0).select("text", n.alias("n"), F.inline(segments(n)))
    own = own.select("text", "n", "i", F.col("at").alias("own_at"), F.substr("text", F.col("at") + 1, F.col("size")).alias("segment"),
                     F.explode(F.sequence(F.greatest(F.col("at") - F.col("i"), F.lit(0)), F.col("at") + F.col("i"))).alias("at"))
    edits = F.floor(F.col("n") / SHARE).cast("int")
    longer = F.col("m") - F.col("n")
    met = own.join(indexed(aliases), ["segment", "at"]).where(
        (F.abs(longer) <= edits) & (F.abs(F.col("at") - F.col("own_at") - longer) <= edits - F.col("i")))
    pairs = met.select("text", "folded", edits.alias("edits")).distinct()
    return pairs.withColumn("distance", F.levenshtein("text", "folded")).where(F.col("distance") <= F.col("edits")).drop("edits")


def spelling_suggestions(unanswered: DataFrame, aliases: DataFrame, k: int = 5) -> DataFrame:
    """For each unanswered query the ``k`` nearest aliases, those of more foods first among equals.

    A query may differ from an alias by at most a third of its characters, once both are
    folded. One that folds to nothing, or has no alias so near, gives no rows."""
    queries = unanswered.select("query").distinct().withColumn("text", fold("query"))
    known = aliases.groupBy("alias").agg(F.count_distinct("food_number").alias("foods")).withColumn("folded", fold("alias"))
    near = near_texts(queries.select("text").distinct(), known.select("folded").distinct())
    best = Window.partitionBy("text").orderBy("distance", F.desc("foods"), "alias")
    ranked = near.join(known, "folded").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return queries.join(ranked, "text").select("query", "rank", F.col("alias").alias("suggestion"), "distance", "foods")
