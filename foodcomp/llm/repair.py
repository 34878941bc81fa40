"""The cheapest edits that give a conversation its form: a system turn or none, then user and assistant in turn.

A blank or repeated turn has to go, and one that breaks off costs extra if it stays. Edits
are the edges of an acyclic graph over turns and places in that form. The weight of a path
is one integer: its high digits are the cost, and its low ones have a fixed width and spell
the edits from the first on, with zeros after the last. So the least integer is the cheapest
repair, and among equals the one whose letters come first."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foodcomp.llm.common import stored

SPACE = " \t\n\x0b\x0c\r"
#: What edits cost, and what a turn that breaks off costs on top if it isn't deleted.
COST = {"K": 0, "R": 1, "D": 2, "I": 5}
BROKEN = 5
#: Digits of the letters in their order; zero ends an audit. Each is three bits wide.
DIGIT, WIDTH = {"D": 1, "I": 2, "K": 3, "R": 4}, 3
#: The form: from each place, the roles that may follow and where they lead. It may end at the first and last place.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
#: Turns whose letters stand in one integer. At the end of such a stretch, what follows is replaced by its rank.
STRETCH = 256


def edits(place: int, turn: str, fault: str) -> Iterator[tuple[str, str | None, int, int]]:
    """(edit, new role, next place, cost) of each way to deal with a turn."""
    yield "D", None, place, COST["D"]
    if fault not in "bd":
        extra = BROKEN if fault == "t" else 0
        for role, after in NEXT[place].items():
            if role == turn:
                yield "K", role, after, extra + COST["K"]
            if role != "s":
                yield "R", role, after, extra + COST["R"]


def cheapest(turns: str, faults: str) -> tuple[int, str, list[tuple[int | None, str]]]:
    """Cost and letters of the best repair, and (turn it comes from, role) of each turn that it leaves.

    ``turns`` has the initial of each turn's role and ``faults`` one of ``bdt`` or a blank."""
    top = WIDTH * 3 * (min(len(turns), STRETCH) + 1)  # two inserts and an edit for each turn, and as much at the end
    low = (1 << top) - 1

    def before(letter: str, cost: int, weight: int) -> int:
        """The weight of a path that starts with ``letter`` and goes on with one of ``weight``."""
        return ((weight >> top) + cost << top) | DIGIT[letter] << top - WIDTH | (weight & low) >> WIDTH

    def with_inserts(weights: list[int | None]) -> list[int | None]:
        """At most two inserts help: a pair is only missing after a system turn."""
        for _ in range(2):
            options = [[before("I", COST["I"], weights[after]) for role, after in NEXT[p].items() if role != "s" and weights[after] is not None]
                       for p in range(4)]
            weights = [min([w for w in [weights[p], *options[p]] if w is not None], default=None) for p in range(4)]
        return weights

    def stretch(begin: int, end: int, last: list[int]) -> list[list[int]]:
        """The least weight from each place before each turn, given those after the stretch."""
        out = [last]
        for i in range(end - 1, begin - 1, -1):
            out.append(with_inserts([min(before(e, c, out[-1][after]) for e, _, after, c in edits(p, turns[i], faults[i])) for p in range(4)]))
        return out[::-1]

    # Backwards, keeping only what follows each stretch. An insert costs more than two deletions, so no best
    # repair has one, letters in two of them are as many, and the ranks of what follows decide like the letters.
    last = with_inserts([0 if p in ENDS else None for p in range(4)])
    starts, after = list(range(0, len(turns), STRETCH)), [last]
    for begin in reversed(starts):
        first = stretch(begin, min(begin + STRETCH, len(turns)), after[-1])[0]
        ranks = {w: i + 1 for i, w in enumerate(sorted({w & low for w in first}))}
        after.append([w >> top << top | ranks[w & low] << top - WIDTH for w in first] if begin else first)
    cost, place, letters, left = after[-1][0] >> top, 0, [], []

    def insert(weights: list[int], weight: int) -> int:
        nonlocal place
        role, place = next((r, to) for r, to in NEXT[place].items() if r != "s" and before("I", COST["I"], weights[to]) == weight)
        letters.append("I")
        left.append((None, role))
        return weights[place]

    for begin, follow in zip(starts, after[-2::-1]):
        weights = stretch(begin, min(begin + STRETCH, len(turns)), follow)
        for i, (here, then) in enumerate(zip(weights, weights[1:]), begin):
            weight = here[place]
            while weight >> top - WIDTH & 7 == DIGIT["I"]:
                weight = insert(here, weight)
            letter, role, place = next((e, r, to) for e, r, to, c in edits(place, turns[i], faults[i]) if before(e, c, then[to]) == weight)
            letters.append(letter)
            if role:
                left.append((i, role))
    while place not in ENDS:
        insert(last, last[place])
    return cost, "".join(letters), left


def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def numbered(messages: DataFrame) -> DataFrame:
    """(conv_id, row, turn, role, text, initial, fault): rows from 1 in order of turn, nulls first, then role and text."""
    text = F.coalesce("text", F.lit(""))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text")).repartition("conv_id")
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (F.when(end == "", "b").when(F.row_number().over(seen) > 1, "d").when(~end.isin(".", "!", "?"), "t").otherwise(" "))
    first = F.left("role", F.lit(1))
    rows = rows.withColumn("fault", fault).withColumn("row", F.row_number().over(order))
    return rows.select("conv_id", "row", "turn", "role", "text", F.when(first.isin("s", "u", "a"), first).otherwise("x").alias("initial"), "fault")


def repair(messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report on each conversation and the turns that its cheapest repair leaves.

    The report has ``conv_id``; ``gaps``, the turn numbers missing between the least and the
    largest; the turns whose first fault is to be ``blank``, a ``duplicate`` of an earlier role
    and text, or ``truncated`` before an end of sentence; ``illegal``, the neighbours whose roles
    can't follow each other; the ``cost`` of the repair; and its ``audit``, a letter for each edit:
    D(elete), I(nsert), K(eep) or R(erole). Turns have ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    A null role or text is empty. Roles count by their first letter, and one that is not s, u or
    a can't stay. Rows of a turn without a number come first; rows with one number count in the order
    of role and text. Rows without a conversation's id form one. A conversation may leave no turns.
    One task reads a conversation as a stream and keeps a few bytes for each turn; texts
    are joined to their edits by conversation and turn. Other columns are left out."""
    named = messages.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                            F.col(role).alias("role"), F.col(text).alias("text"))
    rows = stored(numbered(named), "messages")
    legal = {"su", "ua", "au"}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, group in groupby(streamed(batches), lambda r: r[0]):
            turns, faults, numbers, first, last = bytearray(), bytearray(), 0, None, None
            for _, number, initial, fault in group:
                turns += initial.encode()
                faults += fault.encode()
                if number is not None and number != last:
                    numbers, first, last = numbers + 1, number if first is None else first, number
            who, what = turns.decode(), faults.decode()
            cost, audit, left = cheapest(who, what)
            gaps = last - first + 1 - numbers if numbers else 0
            found = [gaps, *map(what.count, "bdt"), sum(a + b not in legal for a, b in zip(who, who[1:])), cost]
            origin = pa.StructArray.from_arrays([pa.array([None if i is None else i + 1 for i, _ in left], pa.int32()),
                                                 pa.array([r for _, r in left], pa.string())], ["row", "initial"])
            yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), *[pa.array([x], pa.int64()) for x in found], pa.array([audit]),
                                              pa.ListArray.from_arrays(pa.array(np.array([0, len(left)], np.int32)), origin)],
                                             names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])

    read = rows.select("conv_id", "row", "turn", "initial", "fault").repartition("conv_id").sortWithinPartitions("conv_id", "row").drop("row")
    found = stored(read.mapInArrow(search, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                           "audit string, turns array<struct<row:int,initial:string>>"), "repairs")
    places = found.select("conv_id", F.posexplode("turns").alias("place", "edit")).alias("p")
    same = F.col("p.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("p.edit.row") == F.col("r.row"))
    kept = F.col("r.initial") == F.col("p.edit.initial")
    new = F.when(F.col("p.edit.initial") == "u", "user").otherwise("assistant")
    turns = places.join(rows.alias("r"), same, "left").select("p.conv_id", "p.place", F.when(kept, F.col("r.role")).otherwise(new).alias("role"),
                                                              F.coalesce("r.text", F.lit("")).alias("text"))
    return found.drop("turns"), turns


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines in order, read as a stream."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, group in groupby(streamed(batches), lambda r: r[0]):
            whole = hashlib.sha256()
            for i, (_, role, text) in enumerate(group):
                whole.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv], pa.int64()), "sha256": [whole.hexdigest()]})

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return ordered.mapInArrow(digest, "conv_id long, sha256 string")
