"""Packing of tokenised documents into sequences of fixed length.

How many pieces there are of each length is a table of at most ``capacity`` rows,
whatever the corpus's size. The packing is planned on those counts: pieces above a
third of the capacity are matched, at most two in a sequence, and the smaller ones
go to the tightest gap left. Every piece then finds its place in the plan by its
length and its number among the pieces of that length."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foodcomp.llm.common import small_batches, stored, texts

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Rows of one length are numbered in so many groups, so that no length lands in one task.
GROUPS = 1024
#: Bytes above those of Latin letters; combining marks, before which the case of letters may count, are written with them.
HIGH = re.compile(rb"[\xca-\xff]")
#: A full stop or comma that ends a word of letters is a token of its own.
STOP = re.compile(rb"([.,])(?<=[a-z].)(?=\s)")
#: Lower-case Latin letters, which normalisation leaves as they are.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\xa0-\xb6\xb8-\xbf])+")
#: Bytes of text whose words are looked up together.
TOGETHER = 1 << 18


def words(text: bytes) -> list[bytes]:
    """The words of a text, or others with the same ids that recur more often."""
    cased = b"<|" in text or (not text.isascii() and HIGH.search(text))  # special tokens have a case, too
    return (text if cased else STOP.sub(rb" \1", text.lower())).split()


class WordIds:
    """The ids of each word as little-endian 32-bit bytes, by a lower-casing vocabulary of bytes.

    White space ends every token of the vocabulary, so a text's ids are those of its
    words, one after another. Words recur; each is encoded once, and the table is emptied
    at ``limit`` words to bound its memory."""

    def __init__(self, vocabulary: str, limit: int = 300_000):
        self.tokenizer, self.limit = Tokenizer.from_str(vocabulary), limit
        self.known: dict[bytes, bytes] = {}

    def learn(self, found: set[bytes]) -> None:
        """Encode the words that aren't known yet: plain ones by the model alone, the others as one
        text, which takes far less time than one by one."""
        new = found.difference(self.known)
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
            new = found
        plain = list(filter(LETTERS.fullmatch, new))
        others = list(new.difference(plain))
        if plain:
            # the vocabulary spells a byte as the character of that number, but these two, which can't be printed
            spelt = b" ".join(plain).decode("latin-1").replace("\xa0", "\u0142").replace("\xad", "\u0143").split(" ")
            tokenize = self.tokenizer.model.tokenize
            tokens = [[token.id for token in tokenize(word)] for word in spelt]
            self.keep(plain, list(chain.from_iterable(tokens)), np.cumsum(list(map(len, tokens))))
        texts = [w.decode("utf-8", "replace") for w in others]
        encoded = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.keep(others, encoded.ids, np.searchsorted([begin for begin, _ in encoded.offsets], begins[1:]))

    def keep(self, new: list[bytes], ids: list[int], ends: np.ndarray) -> None:
        """Each word's ids end at the place in ``ids`` that ``ends`` gives."""
        packed, ends = np.array(ids, "<u4").tobytes(), (4 * ends).tolist()
        self.known.update(zip(new, [packed[begin:end] for begin, end in zip([0, *ends], ends)]))

    def of_texts(self, owned: Iterator[tuple]) -> Iterator[tuple]:
        """(owner, ids) for each (owner, text), some texts at a time."""
        held, size = [], 0
        for owner, text in owned:
            held.append((owner, words(text)))
            size += len(text)
            if size >= TOGETHER:
                yield from self.of_words(held)
                held, size = [], 0
        yield from self.of_words(held)

    def of_words(self, held: list[tuple]) -> Iterator[tuple]:
        self.learn(set().union(*(found for _, found in held)))
        for owner, found in held:
            yield owner, b"".join(map(self.known.__getitem__, found))


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The pieces of each document: its ids, then ``end_id``, cut at every ``capacity`` ids.

    ``vocabulary`` is the text of a tokenizer's JSON file."""
    small_batches(documents.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(vocabulary)
        for batch in batches:
            rows = []
            for owner, ids in known.of_texts(zip(batch.column(0).to_pylist(), texts(batch.column(1)))):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((owner, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(columns)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col(doc_id).cast("long"), text).mapInArrow(cut, PIECES)


class Plan:
    """Places for pieces by length: ``runs`` of (length, first, n, each, sequence, offset).

    Pieces number ``first`` to ``first + n - 1`` of a length go to the sequences from
    ``sequence`` on, ``each`` of them side by side from ``offset``."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences, self.runs = capacity, 0, []
        self.left = [counts.get(n, 0) for n in range(capacity + 1)]
        self.placed = [0] * (capacity + 1)
        self.gaps: dict[int, list[tuple[int, int]]] = {}  # gap: [(first sequence, how many)]
        self.open = 0  # bit g is set while some sequence has a gap of g
        self._match_large()
        for length in range(capacity // 3, 0, -1):
            self._fill_gaps(length)

    def _put(self, length: int, sequence: int, sequences: int, each: int, gap: int) -> None:
        n = sequences * each
        self.runs.append((length, self.placed[length], n, each, sequence, self.capacity - gap))
        self.placed[length] += n
        self.left[length] -= n

    def _free(self, gap: int, sequence: int, sequences: int) -> None:
        if gap and sequences:
            self.gaps.setdefault(gap, []).append((sequence, sequences))
            self.open |= 1 << gap

    def _match_large(self) -> None:
        third = self.capacity // 3
        for length in range(self.capacity, third, -1):
            partner = min(length, self.capacity - length)
            while self.left[length]:
                while partner > third and not (self.left[partner] - (partner == length) > 0):
                    partner -= 1
                pair = partner > third
                n = self.left[length] if not pair else (
                    self.left[length] // 2 if partner == length else min(self.left[length], self.left[partner]))
                first, gap = self.sequences, self.capacity - length
                self.sequences += n
                self._put(length, first, n, 1, self.capacity)
                if pair:
                    self._put(partner, first, n, 1, gap)
                    gap -= partner
                self._free(gap, first, n)

    def _fill_gaps(self, length: int) -> None:
        while self.left[length]:
            fitting = self.open >> length
            if not fitting:
                each = self.capacity // length
                n = -(-self.left[length] // each)
                self._free(self.capacity, self.sequences, n)
                self.sequences += n
                continue
            gap = length + (fitting & -fitting).bit_length() - 1
            first, n = self.gaps[gap].pop()
            if not self.gaps[gap]:
                self.open ^= 1 << gap
            each = min(gap // length, self.left[length])
            used = min(n, self.left[length] // each)
            self._put(length, first, used, each, gap)
            self._free(gap - each * length, first, used)
            self._free(gap, first + used, n - used)


def numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` and ``number``: 0, 1, 2 ... among the pieces of the same length."""
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(GROUPS)).cast("int"))
    sizes = grouped.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    return (grouped.withColumn("within", within).join(starts, ["length", "part"])
            .withColumn("number", F.col("before") + F.col("within") - 1).drop("part", "within", "before"))


def pack(documents: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """A place in a sequence for each piece of each document: (doc_id, piece, start,
    length, ids_crc32, sequence_id, offset).

    Only documents longer than ``capacity`` are cut. A null or empty text is one piece
    that holds ``end_id`` alone. Repeated rows and rows without an id are packed like any
    other. No documents give no rows. Other columns of the input are left out."""
    pieces = stored(token_pieces(documents, vocabulary, capacity, end_id, doc_id, text), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    runs = np.array(sorted(Plan(counts, capacity).runs), np.int64).reshape(-1, 6)
    span = int(sum(counts.values())) + 1
    starts = runs[:, 0] * span + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            run = runs[np.searchsorted(starts, length * span + number, "right") - 1]
            nth = number - run[:, 1]
            own = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(run[:, 4] + nth // run[:, 3]), pa.array(run[:, 5] + nth % run[:, 3] * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return numbered(pieces).mapInArrow(place, PIECES + ", sequence_id long, offset long")
