"""Character n-grams for substring search without a cross join.

A text contains a literal string only if it contains every unigram/bigram of
that string. Documents are indexed as (gram, doc) postings; each pattern is
reduced to its required grams; the pattern's candidate documents are the
postings of its rarest required gram (an equi-join), and the candidates are
then verified with the exact predicate. Candidates are a superset of the
matches, so results are exact, and the work is proportional to the
selectivity of the rarest gram rather than to documents × patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _grams_of(text: Column) -> Column:
    """Unigrams of a 1-character string, else its bigrams (empty for empty/null)."""
    n = F.coalesce(F.length(text), F.lit(0))
    bigrams = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                          lambda i: F.substr(text, i, F.lit(2)))
    return (F.when(n >= 2, bigrams).when(n == 1, F.array(text))
            .otherwise(F.array().cast("array<string>")))


def index_grams(text: Column) -> Column:
    """All unigrams and bigrams of a text (what a document can offer)."""
    n = F.coalesce(F.length(text), F.lit(0))
    uni = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                      lambda i: F.substr(text, i, F.lit(1)))
    return F.array_distinct(F.when(n >= 1, F.concat(uni, _grams_of(text)))
                            .otherwise(F.array().cast("array<string>")))


def literal_grams(text: Column) -> Column:
    """Grams a document must contain to contain ``text`` literally."""
    return F.array_distinct(_grams_of(text))


def pattern_grams(pattern: Column) -> Column:
    """Grams required by a LIKE pattern: those of each literal run between the
    ``%`` and ``_`` wildcards. Empty when the pattern has no literal character."""
    segments = F.filter(F.split(pattern, "[%_]", -1), lambda s: F.length(s) > 0)
    return F.array_distinct(F.flatten(F.transform(segments, _grams_of)))


def postings(docs: DataFrame, doc_cols: list[str], grams_col: Column) -> DataFrame:
    """Distinct (gram, doc...) postings from a grams array column."""
    return docs.select(F.explode(grams_col).alias("gram"), *doc_cols).distinct()


def candidates(post: DataFrame, pats: DataFrame, pat_cols: list[str], doc_cols: list[str]) -> DataFrame:
    """(pattern..., doc...) pairs: the postings of each pattern's rarest gram.

    ``pats`` has the pattern key columns and a ``gram`` column (one row per
    required gram). A gram no document has gives a count of 0, so the pattern
    gets no candidates, as it cannot match."""
    freq = post.groupBy("gram").agg(F.count("*").alias("df"))
    pg = pats.join(freq, "gram", "left").withColumn("df", F.coalesce("df", F.lit(0)))
    rarest = pg.groupBy(*pat_cols).agg(F.min_by("gram", F.struct("df", "gram")).alias("gram"))
    return rarest.join(post, "gram").select(*pat_cols, *doc_cols)
