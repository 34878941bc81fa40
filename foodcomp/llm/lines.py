"""Removal of lines that several documents share.

Two Bloom filters of fixed size record which line keys were seen, and which were
seen in a second document. Every task fills its own pair, sent as positions; the
pairs are merged by segment. Only lines that the second filter suspects are
shuffled, as digests, to confirm them exactly and find their first document."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from foodcomp.llm.bloom import in_filter, seen_twice
from foodcomp.llm.common import free_name, small_batches, texts

SPACES = b" \t\n\r\x0b\f"
CONTINUATION = bytes(range(0x80, 0xC0))


def line_keys(text: bytes, min_chars: int) -> list[bytes]:
    """The key of each line: stripped, A-Z in lower case; empty if under ``min_chars`` code points."""
    keys = [line.strip(SPACES) for line in text.lower().split(b"\n")]
    return [k if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.translate(None, CONTINUATION)) >= min_chars)
            else b"" for k in keys]


def key_codes(keys: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The distinct keys that are not empty, and a 64-bit code for each."""
    keys = list({k for k in keys if k})
    return keys, np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))


def repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 10,
                   filter_bits: int = 1 << 26) -> DataFrame:
    """(doc_id, drops): for each document that loses lines, the digests of their keys.

    A key that at least two documents hold is lost by all but the smallest id.
    ``filter_bits`` bounds the memory and what is sent to the executors; about ten
    bits a distinct line keep needless confirmations rare. With fewer, more lines are
    confirmed, and the result is the same."""
    spark: SparkSession = documents.sparkSession
    rows = documents.select(F.col(text).alias("text"), F.col(doc_id).cast("long").alias("doc_id")).where("doc_id is not null")
    suspects = spark.sparkContext.broadcast(seen_twice(rows.select("text"), lambda t: key_codes(line_keys(t, min_chars))[1], filter_bits))

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = suspects.value
        for batch in batches:
            digests, owners = [], []
            for t, owner in zip(texts(batch.column(0)), batch.column(1).to_pylist()):
                keys, codes = key_codes(line_keys(t, min_chars))
                hit = np.flatnonzero(in_filter(bits, codes))
                digests += [digest(keys[i]) for i in hit]
                owners += [owner] * len(hit)
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(owners, pa.int64())], names=["line", "doc_id"])

    held = rows.mapInArrow(suspected, "line binary, doc_id long")
    first = held.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    lost = held.join(first.select("line", "first"), "line").where("doc_id > first")
    return lost.groupBy("doc_id").agg(F.collect_set("line").alias("drops"))


def digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def without_lines(text: bytes, drops: list[bytes] | None, min_chars: int) -> tuple[bytes, int, int]:
    """The text without the lines whose digests are in ``drops``, its lines before, and those dropped."""
    lines = text.split(b"\n")
    if not drops:
        return text, len(lines), 0
    gone = set(drops)
    kept = [line for line, key in zip(lines, line_keys(text, min_chars)) if not key or digest(key) not in gone]
    return b"\n".join(kept), len(lines), len(lines) - len(kept)


def dedup_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 10,
                filter_bits: int = 1 << 26, into: str = "lines") -> DataFrame:
    """``documents`` with ``text`` less its repeated lines, and a struct column, named
    by ``into``, of ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without surrounding white space and in lower case; lines of
    under ``min_chars`` characters always stay. Of several documents that hold a line,
    the smallest id keeps it, with all its occurrences there. A null text becomes one
    empty line. Rows that share an id count as one document; rows without an id keep
    every line and take none from others. A column with the name ``into`` is replaced."""
    small_batches(documents.sparkSession)
    drops, key = free_name(documents, "_drops"), free_name(documents, "_id")

    @F.arrow_udf("struct<text:string,n_lines:bigint,n_dropped:bigint>")
    def cut(column: pa.Array, lost: pa.Array) -> pa.Array:
        rows = [without_lines(t, d, min_chars) for t, d in zip(texts(column), lost.to_pylist())]
        kept, before, gone = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())],
            names=["text", "n_lines", "n_dropped"])

    lost = repeated_lines(documents, doc_id, text, min_chars, filter_bits)
    lost = lost.select(F.col("doc_id").alias(key), F.col("drops").alias(drops))
    joined = documents.join(lost, documents[doc_id] == lost[key], "left").drop(key)
    out = joined.withColumn(drops, cut.asNondeterministic()(F.col(text), F.col(drops)))
    return out.withColumn(text, F.col(drops)["text"]).withColumn(
        into, F.struct(F.col(drops)["n_lines"].alias("n_lines"), F.col(drops)["n_dropped"].alias("n_dropped"))).drop(drops)
