"""Quality rules for documents, sharpened by the record of their host.

Every document is measured by itself. For each rule, the failures of all documents
of a host give its failure rate, which a beta prior fitted to all hosts shrinks, so
that a host with few documents is judged mostly by the corpus. The more often a host
fails a rule, the closer that rule's limit comes to its strict value. In a host that
fails as a whole, all rules are strict."""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foodcomp.llm.common import free_name, shingle_codes, small_batches, stored, texts, word_codes

SPACES = b" \t\n\r\x0b\f"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RULES = ("symbols", "lines", "repeats")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in runs of ``window`` words that occur twice or more."""
    runs = shingle_codes(word_codes(words), window)
    if len(runs) < 2:
        return 0
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    if len(counts) == len(runs):
        return 0
    starts = np.flatnonzero(counts[which] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, SPACES + CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measures(column: pa.Array) -> pa.Array:
    rows = np.array([measure(t) for t in texts(column)], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(MEASURES))], names=list(MEASURES))


def base_failure(m: Column, min_words: int = 20, max_repeat_pct: int = 30) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_pct * m["n_words"])


def failures(m: Column, strictness: dict[str, Column | float]) -> dict[str, Column]:
    """What fails each rule, whose limit lies between an ordinary one, at a strictness of 0,
    and a strict one, at 1: symbols for every fourth or fifth word; five repeated lines, and
    ordinarily one more for every ten words; three tenths or one tenth of the words repeated."""
    n = m["n_words"]
    return {"symbols": 20 * m["n_symbols"] > n * (5 - F.lit(strictness["symbols"])),
            "lines": 10 * (m["n_dup_lines"] - 4) > n * (1 - F.lit(strictness["lines"])),
            "repeats": 10 * m["n_repeat_words"] > n * (3 - 2 * F.lit(strictness["repeats"]))}


def odd_lengths(m: Column) -> Column:
    """Words of unlikely average length. Scripts without spaces have them in every text,
    so they don't count towards a host's failures."""
    return (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])


def host_rates(judged: DataFrame, host: str, failed: list[str]) -> DataFrame:
    """(host, n_docs, and for each column of ``failed`` its rate): failure rates shrunk by
    an empirical beta prior.

    The prior's mean is the corpus's failure rate. Its weight follows from how much
    hosts differ beyond chance (method of moments) and lies between 1 and 1,000
    documents; with a single host or none that differ, it is 1,000."""
    hosts = judged.groupBy(host).agg(F.count("*").alias("n_docs"), *[F.sum(F.col(f).cast("long")).alias(f) for f in failed])
    n = F.col("n_docs")
    sums = hosts.agg(F.sum("n_docs").alias("n"), F.count("*").alias("hosts"), F.sum(n * n).alias("n2"),
                     *[F.sum(f).alias(f"k_{f}") for f in failed], *[F.sum(F.col(f) * F.col(f) / n).alias(f"kk_{f}") for f in failed])

    def prior(f: str) -> list[Column]:
        mean = F.col(f"k_{f}") / F.col("n")
        chance = mean * (1 - mean)
        spread = F.col(f"kk_{f}") - F.col("n") * mean * mean
        between = F.try_divide(spread - (F.col("hosts") - 1) * chance, F.col("n") - F.col("n2") / F.col("n"))
        weight = F.when(between > 0, F.least(F.lit(1000.0), F.greatest(F.lit(1.0), chance / between - 1))).otherwise(1000.0)
        return [mean.alias(f"mean_{f}"), weight.alias(f"weight_{f}")]

    priors = sums.select(*[c for f in failed for c in prior(f)])
    return hosts.join(F.broadcast(priors)).select(  # the priors are one row
        host, "n_docs", *[((F.col(f) + F.col(f"mean_{f}") * F.col(f"weight_{f}")) / (n + F.col(f"weight_{f}"))).alias(f) for f in failed])


def judge(documents: DataFrame, text: str = "text", host: str = "source", max_host_rate: float = 0.5,
          into: str = "verdict") -> DataFrame:
    """``documents`` and one more column, named by ``into``: a struct of the measures of
    ``text``, ``base_failed``, ``host_rate`` and ``kept``.

    A document is kept unless it fails the base rules or one of :func:`failures`. A rule's
    strictness grows with the host's shrunk rate of documents beyond its strict limit, up to
    1 at ``max_host_rate``. ``host_rate`` is the rate of documents that fail the base rules or
    any strict limit; where it exceeds ``max_host_rate``, all rules are strict, and words of
    odd length fail too. A null or empty
    text has no words and fails. Documents without a host are judged as one host.
    Repeated rows are judged alike. Columns of the input stay, whatever their names;
    only one with the name ``into`` is replaced."""
    small_batches(documents.sparkSession)
    m, key = free_name(documents, "_measures"), free_name(documents, "_host")
    measured = documents.withColumn(m, measures(F.col(text)))
    base = base_failure(F.col(m))
    strict = failures(F.col(m), dict.fromkeys(RULES, 1))
    failed = measured.select(F.col(host).alias("_key"), reduce(or_, strict.values(), base).alias("any"),
                             *[c.alias(rule) for rule, c in strict.items()])
    rates = host_rates(failed, "_key", ["any", *RULES]).select(F.col("_key").alias(key), F.struct("any", *RULES).alias(key + "r"))
    rates = stored(rates, "rates")  # so Spark knows their size, and shuffles no texts to join few hosts
    judged = measured.join(rates, documents[host].eqNullSafe(rates[key]), "left")
    rate = F.col(key + "r")["any"]
    bad_host = rate > max_host_rate
    strictness = {rule: F.when(bad_host | (F.col(key + "r")[rule] >= max_host_rate), 1.0)
                  .otherwise(F.col(key + "r")[rule] / max_host_rate) for rule in RULES}
    kept = ~reduce(or_, failures(F.col(m), strictness).values(), base | (bad_host & odd_lengths(F.col(m))))
    verdict = F.struct(*[F.col(m)[x].alias(x) for x in MEASURES], base.alias("base_failed"),
                       rate.alias("host_rate"), kept.alias("kept"))
    return judged.withColumn(into, verdict).drop(m, key, key + "r")


def keep_good(documents: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` that :func:`judge` keeps, with their own columns."""
    verdict = free_name(documents, "_verdict")
    return judge(documents, into=verdict, **options).where(F.col(verdict)["kept"]).drop(verdict)
