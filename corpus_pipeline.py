"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, what its predecessor kept and the folder of input
tables; what it returns is written as Parquet before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodcomp.llm import jobs, lines, ngram_join, packing, quality
from foodcomp.llm.common import free_name, stored


def rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; n_chars follows the text.

    One of which a fifth or less is left is a copy of earlier ones, so it goes as a whole
    instead of leaving a scrap. Null and empty texts stay."""
    counts, size = free_name(docs, "_lines"), free_name(docs, "_size")
    out = lines.dedup_lines(docs.withColumn(size, F.length("text")), into=counts)
    scrap = (F.length("text") < F.col(size)) & (F.length("text") * 5 <= F.col(size))
    out = out.where(~F.coalesce(scrap, F.lit(False))).drop(counts, size)
    return out.selectExpr(*[f"length(text) as {c}" if c == "n_chars" else f"`{c}`" for c in out.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word runs."""
    return ngram_join.keep_one(docs, size=5, percent=80)


def weighted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mixture of nine tenths of the words, each document once at most."""
    epochs = free_name(docs, "_epochs")
    return jobs.mixture(docs, share=0.9, max_epochs=1, into=epochs).drop(epochs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return packing.pack(docs, jobs.vocabulary())


STAGES = [("quality_rules", rules), ("line_dedup", first_lines), ("ngram_join", one_of_each),
          ("source_mixing", weighted), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
