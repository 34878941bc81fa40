"""Removal of text that occurs twice, found by sorting suffixes.

Each task sorts the suffixes of its share by difference covers: it sorts the triples at
two of three positions, recurses on their names until all differ, merges the remaining
suffixes, and compares each suffix with the next on the length that counts.

What can match is brought together first. A rolling hash marks every string by the
gram in it that has the least hash, so equal strings have equal marks. Only stretches whose
mark occurs twice are sorted, those with one mark in one task, and each distinct one once,
with the number of its occurrences."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from foodcomp.llm.bloom import in_filter, seen_twice
from foodcomp.llm.common import MIXERS, free_name, stored, texts

#: Bytes of a gram: a power of two that is at most half of the least length.
GRAM = 64
#: Bytes sorted at once. Names must stay under 2 ** 21, so that three fit one integer.
SORTED_BYTES = 1 << 20
U = np.uint64


def gram_codes(text: np.ndarray) -> np.ndarray:
    """A 64-bit code for the gram at each position."""
    codes, n, factor = text.astype(U) + U(1), 1, MIXERS[0]
    while n < GRAM:
        codes = codes[:-n] * U(factor) + codes[n:]
        n, factor = 2 * n, factor * factor % (1 << 64)
    codes ^= codes >> U(29)
    codes *= U(MIXERS[1])
    return codes ^ (codes >> U(32))


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(at, n, mark): the ``n`` strings of ``length`` bytes from ``at`` on share one gram, whose code is ``mark``.

    It is the string's gram of least code, the first of several, so it depends on the string
    only. Equal strings that start at different places are in different stretches."""
    if len(text) < length:
        none = np.empty(0, np.int64)
        return none, none, none.astype(U)
    codes = gram_codes(np.frombuffer(text, np.uint8))
    least, n, window = codes >> U(32) << U(32) | np.arange(len(codes), dtype=U), 1, length - GRAM + 1
    strings = len(text) - length + 1
    while 2 * n <= window:
        least, n = np.minimum(least[:-n], least[n:]), 2 * n
    least = np.minimum(least[:strings], least[window - n : window - n + strings])
    at = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return at, np.diff(at, append=strings), codes[(least[at] & U(0xFFFFFFFF)).astype(np.int64)]


def pack(*names: np.ndarray) -> np.ndarray:
    """One integer that sorts like the names, each under 2 ** 21."""
    key = names[0].astype(U)
    for n in names[1:]:
        key = (key << U(21)) | n.astype(U)
    return key


def suffix_ranks(names: np.ndarray) -> np.ndarray:
    """The rank of each suffix of ``names``, which are at least 1 and under 2 ** 21."""
    size = len(names)
    if size < 3:
        return np.argsort(sorted(range(size), key=lambda i: names[i:].tolist()))
    padded = np.append(names, [0, 0, 0])
    ones, twos, zeros = (np.arange(k, size + (k == 1 and size % 3 == 1), 3) for k in (1, 2, 0))
    sampled = np.concatenate([ones, twos])
    triples = pack(padded[sampled], padded[sampled + 1], padded[sampled + 2])
    distinct, named = np.unique(triples, return_inverse=True)
    order = named if len(distinct) == len(sampled) else suffix_ranks(named + 1)
    rank = np.zeros(size + 3, np.int64)  # of sampled suffixes; 0 is past the end
    rank[sampled] = order + 1

    first = np.argsort(pack(padded[zeros], rank[zeros + 1]))
    zeros = zeros[first]
    ones, twos = ones[np.argsort(rank[ones])], twos[np.argsort(rank[twos])]
    before = (np.searchsorted(pack(padded[ones], rank[ones + 1]), pack(padded[zeros], rank[zeros + 1]))
              + np.searchsorted(pack(padded[twos], padded[twos + 1], rank[twos + 2]), pack(padded[zeros], padded[zeros + 1], rank[zeros + 2])))
    place = np.empty(size + 1, np.int64)
    place[zeros] = np.arange(len(zeros)) + before
    sampled = sampled[np.argsort(rank[sampled])]
    place[sampled] = np.arange(len(sampled)) + np.searchsorted(before, np.arange(len(sampled)), "right")
    return place[:size] - (size % 3 == 1)  # the empty suffix, sampled to close the ones, is the least


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """Where in each string ``length`` bytes start that also start elsewhere in them."""
    joined = np.frombuffer(b"\0".join(strings) + b"\0" * 8, np.uint8)
    sizes = np.array([len(s) + 1 for s in strings])
    ends = np.cumsum(sizes)
    names = joined[:-7].astype(np.int64) + 2
    names[ends - 1] = 1  # a closing mark that no text holds
    fits = np.repeat(ends - 1, sizes) - np.arange(ends[-1]) >= length
    order = np.empty(len(names), np.int64)
    order[suffix_ranks(names)] = np.arange(len(names))
    order = order[fits[order]]
    a, b = order[:-1], order[1:]
    eight = np.lib.stride_tricks.sliding_window_view(joined, 8)
    for k in [*range(0, length - 8, 8), length - 8]:
        same = (eight[a + k] == eight[b + k]).all(1)
        a, b = a[same], b[same]
    found = np.zeros(len(names), bool)
    found[a] = found[b] = True
    return [np.flatnonzero(found[e - n : e]) for e, n in zip(ends, sizes)]


def marked(rows: DataFrame, length: int, filter_bits: int) -> DataFrame:
    """(doc, version, at, n, mark, m2): stretches of (text, doc, version) whose mark may occur twice.

    ``mark`` and ``m2`` name the bytes that the stretch's strings cover."""
    def marks(text: bytes) -> np.ndarray:
        return stretches(text, length)[2]

    suspects = rows.sparkSession.sparkContext.broadcast(seen_twice(rows.select("text"), marks, filter_bits))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], [], []]
            for text, doc, version in zip(texts(batch.column(0)), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                at, n, mark = stretches(text, length)
                use = in_filter(suspects.value, mark)
                at, n = at[use].tolist(), n[use].tolist()
                names = [xxh3_64_intdigest(text[a : a + k + length - 1]) - (1 << 63) for a, k in zip(at, n)]
                for column, values in zip(columns, ([doc] * len(at), [version] * len(at), at, n, mark[use].view(np.int64).tolist(), names)):
                    column += values
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc", "version", "at", "n", "mark", "m2"])

    return rows.mapInArrow(find, "doc long, version long, at long, n long, mark long, m2 long")


def cut_out(rows: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted stretches (doc, version, at, n, mark, wide).

    A mark that very many distinct stretches share would make a task too large. Those,
    with ``wide``, are given string by string, each under the digest of its own bytes."""
    lists = wanted.groupBy("doc", "version").agg(F.collect_list(F.struct("at", "n", "mark", "wide")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, doc, version, places in zip(texts(batch.column(0)), *(batch.column(i).to_pylist() for i in (1, 2, 3))):
                out = []
                for p in places:
                    at, n, mark = p["at"], p["n"], p["mark"]
                    if p["wide"]:
                        for i in range(at, at + n):
                            digest = xxh3_128_digest(text[i : i + length])
                            out.append((doc, version, i, int.from_bytes(digest[:8], signed=True), digest[8:], True))
                    else:
                        out.append((doc, version, at, mark, text[at : at + n + length - 1], False))
                if out:
                    columns = zip(*out)
                    kinds = [pa.int64()] * 4 + [pa.binary(), pa.bool_()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc", "version", "at", "mark", "bytes", "wide"])

    return rows.join(lists, ["doc", "version"]).select("text", "doc", "version", "wanted").mapInArrow(
        cut, "doc long, version long, at long, mark long, bytes binary, wide boolean")


def sorted_matches(pieces: DataFrame, length: int) -> DataFrame:
    """(doc, version, at, n): ``n`` strings from ``at`` on that start elsewhere in pieces of the same mark."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("mark", "bytes", "doc", "version", "at")))

    def matches(group: list[tuple]) -> pa.RecordBatch:
        out = []
        for starts, (_, _, doc, version, at) in zip(repeated_starts([g[1] for g in group], length), group):
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else ():
                out.append((doc, version, at + int(run[0]), len(run)))
        columns = list(zip(*out)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc", "version", "at", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, group in groupby(rows(batches), lambda r: r[0]):
            group = list({r[1]: r for r in group}.values())
            more = sum(len(r[1]) + 1 for r in group)
            if held and size + more > SORTED_BYTES:
                yield matches(held)
                held, size = [], 0
            held += group
            size += more
        if held:
            yield matches(held)

    return pieces.repartition("mark").sortWithinPartitions("mark").mapInArrow(search, "doc long, version long, at long, n long")


def repeated_strings(rows: DataFrame, length: int, filter_bits: int) -> DataFrame:
    """(doc, version, runs): where strings of ``length`` bytes start that start elsewhere too."""
    found = stored(marked(rows, length, filter_bits), "stretches")
    distinct = stored(found.groupBy("mark", "m2").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "version", "at", "n")).alias("one")), "distinct")
    size = F.sum(F.col("one.n") + length)
    marks = distinct.groupBy("mark").agg(F.count("*").alias("kinds"), size.alias("size")).where("kinds > 1")
    wanted = distinct.join(marks.select("mark", (F.col("size") > SORTED_BYTES).alias("wide")), "mark").select("one.*", "mark", "wide", "copies")
    pieces = stored(cut_out(rows, wanted, length), "pieces")
    matched = sorted_matches(pieces.where("not wide"), length)
    # strings of a wide mark are as many distinct ones as digests; copies of a stretch are known already
    wide = pieces.where("wide")
    twice = wide.groupBy("mark", "bytes").agg(F.count("*").alias("times")).where("times > 1")
    matched = matched.union(wide.join(twice, ["mark", "bytes"]).select("doc", "version", "at", F.lit(1).cast("long").alias("n")))
    copied = found.join(distinct.where("copies > 1").select("mark", "m2"), ["mark", "m2"]).select("doc", "version", "at", "n")
    return matched.union(copied).groupBy("doc", "version").agg(F.collect_list(F.struct("at", "n")).alias("runs"))


def without_repeats(documents: DataFrame, length: int = 200, text: str = "text", doc_id: str = "doc_id",
                    filter_bits: int = 1 << 26, into: str = "repeats") -> DataFrame:
    """``documents`` and a column, named by ``into``: a struct of ``kept`` (binary), ``n_bytes``,
    ``n_removed`` and ``n_spans``.

    Every byte goes that lies in ``length`` UTF-8 bytes which also start anywhere else, in any
    document; ``n_spans`` counts the stretches removed. ``kept`` may begin or end inside a
    character. No match crosses the end of a document. A null text is empty; repeated rows are
    copies of each other, and all lose what they share. ``filter_bits`` bounds memory and what is
    sent to the executors. A column with the name ``into`` is replaced."""
    doc, version, runs = (free_name(documents, c) for c in ("_doc", "_version", "_runs"))
    keyed = documents.withColumn(doc, F.coalesce(F.col(doc_id).cast("long"), F.lit(0))).withColumn(version, F.xxhash64(text))
    rows = keyed.select(F.col(text).alias("text"), F.col(doc).alias("doc"), F.col(version).alias("version"))

    @F.arrow_udf("struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    def cut(column: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, places in zip(texts(column), found.to_pylist()):
            if not places:
                out.append((t, len(t), 0, 0))
                continue
            edges = np.zeros(len(t) + 1, np.int64)
            at = np.array([(p["at"], p["at"] + p["n"] + length - 1) for p in places])
            np.add.at(edges, at[:, 0], 1)
            np.add.at(edges, at[:, 1], -1)
            gone = np.cumsum(edges)[:-1] > 0
            out.append((np.frombuffer(t, np.uint8)[~gone].tobytes(), len(t), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0])))
        columns = list(zip(*out)) or [()] * 4
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                          names=["kept", "n_bytes", "n_removed", "n_spans"])

    found = repeated_strings(rows, length, filter_bits).select(F.col("doc").alias(doc + "2"), F.col("version").alias(version + "2"), F.col("runs").alias(runs))
    joined = keyed.join(found, (F.col(doc) == F.col(doc + "2")) & (F.col(version) == F.col(version + "2")), "left")
    return joined.withColumn(into, cut(F.col(text), F.col(runs))).drop(doc, version, doc + "2", version + "2", runs)
