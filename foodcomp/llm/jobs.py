"""The corpus operators over the tables of one folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodcomp.llm import chat, embeddings, fingerprints, lines, mixing, ngram_join, packing, quality, repair, secrets, suffixes, urls, whitening
from foodcomp.llm.common import new_folder


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def vocabulary(folder: str | None = None) -> str:
    """The JSON text of the packing tokenizer, from ``folder`` or else $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def ngram_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return ngram_join.group_similar(table(spark, base, "documents"), size=4, percent=85)


def shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """What each document loses to lines that an earlier document holds."""
    out = lines.dedup_lines(table(spark, base, "documents").select("doc_id", "text"))
    return out.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of each document, with its source as host."""
    return quality.judge(table(spark, base, "documents").select("doc_id", "source", "text")).select("doc_id", "verdict.*")


def mixture(documents: DataFrame, share: float, max_epochs: int, **options) -> DataFrame:
    """Mix by form, language and source. Long texts weigh as much as short ones, languages
    by the root of their size, and sources by a power of 0.7, which lifts small ones."""
    form = F.when(F.length("text") >= 4000, "long").otherwise("short")
    size = F.col("tokens").cast("double")
    return mixing.mix(documents, [form, F.col("lang"), F.col("source")], [F.lit(1.0), F.sqrt(size), F.pow(size, F.lit(0.7))],
                      F.col("tokens") * share, max_epochs, **options)


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How often each document is used in a mixture as large as the corpus, in up to four epochs."""
    out = mixture(table(spark, base, "documents"), share=1.0, max_epochs=4)
    return out.select("doc_id", "lang", "source", "epochs")


def packed_sequences(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """A place for every piece of every document in sequences of 4,096 tokens."""
    return packing.pack(table(spark, base, "documents"), vocabulary(tokenizers))


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted turns."""
    typed = messages.select("conv_id", "turn", "role", chat.text_parts("text").alias("content"))
    return chat.read_back(chat.format_turns(typed))


def near_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95."""
    return embeddings.near_vectors(table(spark, base, "embeddings"), cosine=0.95)


#: Regional sections that are left out of the corpus, and the hosts around them that are in.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The host, path and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return urls.judge_urls(table(spark, base, "pages").select("page_id", "url"), rules).select("page_id", "judged.*")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What each document loses to passages of 200 bytes that occur twice."""
    out = suffixes.without_repeats(table(spark, base, "documents").select("doc_id", "text"), length=200)
    return out.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def found_secrets(spark: SparkSession, base: str, ledger: str | None = None) -> DataFrame:
    """Credentials in every document; ``ledger`` is kept between runs, or else new."""
    found = secrets.scan(table(spark, base, "documents").select("doc_id", "text"), ledger or new_folder(spark, "ledger"))

    def listed(kinds: list[str] | None = None):
        spans = F.col("secrets") if kinds is None else F.filter("secrets", lambda s: s["kind"].isin(kinds))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, ["assign", "access", "hex"]), F.sha2(listed(["assign", "access", "hex"]), 256).alias("base_sha256"), listed().alias("spans"))


def version_fingerprints(versions: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and its version ``edited``, and how near that and the text ``next`` are to it."""
    found = fingerprints.compare(versions, "text", {"edited": "edited", "next": "next"})
    return found.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        "fingerprints.fingerprint", F.col("fingerprints.edited").alias("edited_fingerprint"), "fingerprints.near_edited", "fingerprints.near_next")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first 16 whitened components of every vector, in steps of 1/64."""
    vectors = table(spark, base, "embeddings").select("vec_id", whitening.fixed_point("embedding", 64, 1_000_000).alias("vector"))
    return whitening.whiten(vectors, components=16)


def repaired_conversations(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of every one of ``conversations``."""
    report, turns = repair.repair(messages)
    found = report.join(repair.digests(turns), "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
