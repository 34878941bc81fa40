"""A pair of Bloom filters that find what occurs at least twice in a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foodcomp.llm.common import lists, texts

SEGMENT_BITS = 1 << 20


def in_filter(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code is in the filter."""
    at = codes % np.uint64(8 * len(bits))
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def seen_twice(table: DataFrame, codes: Callable[[bytes], np.ndarray], filter_bits: int) -> np.ndarray:
    """The filter of keys seen in two texts or more, as ``filter_bits`` packed bits.

    ``table`` has one column of texts, and ``codes`` gives the codes of a text's keys; one
    that it gives twice counts as seen twice. A key sets one bit. A bit that is set twice is
    in the result, so no repeated key is missed; two keys that share a bit only cause one to
    be confirmed in vain. About ten bits a key keep that rare."""
    segments = filter_bits // SEGMENT_BITS

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(filter_bits // 8, np.uint8), np.zeros(filter_bits // 8, np.uint8)
        for batch in batches:
            found = [codes(t) % np.uint64(filter_bits) for t in texts(batch.column(0))]
            if not found:
                continue
            bits, counts = np.unique(np.concatenate(found), return_counts=True)
            byte, mask = (bits >> np.uint64(3)).astype(np.int64), np.uint8(1) << (bits & np.uint64(7)).astype(np.uint8)
            again = (counts > 1) | (once[byte] & mask > 0)
            np.bitwise_or.at(twice, byte[again], mask[again])
            np.bitwise_or.at(once, byte, mask)
        for s in range(segments):
            part = slice(s * SEGMENT_BITS // 8, (s + 1) * SEGMENT_BITS // 8)
            seen = np.flatnonzero(np.unpackbits(once[part], bitorder="little")).astype(np.int32)
            if len(seen):
                more = np.flatnonzero(np.unpackbits(twice[part], bitorder="little")).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s], pa.int32()), lists([seen], pa.int32()), lists([more], pa.int32())],
                    names=["segment", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for i, s in enumerate(batch.column(0).to_pylist()):
                once, twice = merged.setdefault(s, (np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)))
                seen = batch.column(1)[i].values.to_numpy()
                twice[seen[once[seen]]] = True
                twice[batch.column(2)[i].values.to_numpy()] = True
                once[seen] = True
        for s, (_, twice) in merged.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([s], pa.int32()), pa.array([np.packbits(twice, bitorder="little").tobytes()])],
                names=["segment", "bits"])

    parts = table.mapInArrow(fill, "segment int, once array<int>, twice array<int>")
    merged = parts.repartition(segments, "segment").mapInArrow(merge, "segment int, bits binary")
    out = np.zeros(filter_bits // 8, np.uint8)
    for row in merged.toLocalIterator():  # filter_bits in all, whatever the corpus's size
        out[row.segment * SEGMENT_BITS // 8 : (row.segment + 1) * SEGMENT_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return out
