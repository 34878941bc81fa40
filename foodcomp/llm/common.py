"""Helpers shared by the corpus operators: stored intermediate tables and words."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from foodcomp.session import ensure_checkpoint_dir

#: Odd multipliers that keep the words of a shingle in order.
MIXERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: How many rows with whole texts a Python worker gets at once, and the setting for it.
BATCH_ROWS, BATCH_SETTING = 1000, "spark.sql.execution.arrow.maxRecordsPerBatch"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared checkpoint folder that nothing uses yet."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later plans start from the files, so a lost executor costs no recomputation
    of what came before, and they read only the columns that they use."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of ``BATCH_ROWS``, unless the session sets another number.

    Spark's own 10,000 long texts at once take much memory in the executor and in each of
    its workers, which keep it while they wait for other tasks."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, a few at a time; null becomes empty."""
    for i in range(0, len(column), 256):
        for t in column.slice(i, 256).cast(pa.large_binary()).to_pylist():
            yield t or b""


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code for each run of ``size`` words, given the words' codes."""
    if len(codes) < size:
        return codes[:0]
    out = codes[: len(codes) - size + 1].copy()
    for i in range(1, size):
        out *= np.uint64(MIXERS[0])
        out ^= out >> np.uint64(31)
        out += codes[i : len(codes) - size + 1 + i] * np.uint64(MIXERS[1])
    out ^= out >> np.uint64(29)
    out *= np.uint64(MIXERS[0])
    return out ^ (out >> np.uint64(32))


def lists(values: Iterable[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list per array."""
    values = list(values)
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, kind))
