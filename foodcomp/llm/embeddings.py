"""Near-duplicate vectors by a join of parts of their table.

Vectors are sorted along the directions in which they differ most and cut into parts. A part
knows the box around its vectors, and only parts whose boxes are near enough meet. They meet
where they are read, without a shuffle, so what is written grows with the table and not with
the number of meetings. Single precision finds similar pairs, and those close to the limit are
decided by the cosine of the vectors as given."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodcomp.llm.common import lists, stored
from foodcomp.llm.components import components

#: The most vectors of a part, the most numbers in them, and so many vectors at a time are compared with a part.
PART, NUMBERS = 4096, 1 << 18
STEP = 512
#: Sides of a box, how many of them vectors are sorted by, and about how many vectors the directions are taken from.
#: Any directions give the same links; good ones leave more parts apart.
DIRECTIONS, SORTED, SAMPLE = 8, 3, 1000
SLACK = 1e-6
PARTS = "first long, box array<struct<low: double, high: double>>, nodes binary, copies binary, v binary"


def scaled(x: np.ndarray) -> np.ndarray:
    """The rows in double precision, each times a power of two, which rounds nothing."""
    x = x.astype(np.float64)
    return np.ldexp(x, -np.frexp(np.abs(x).max(1))[1][:, None])


def units(x: np.ndarray) -> np.ndarray:
    x = scaled(x)
    return x / np.sqrt((x * x).sum(1))[:, None]


def directions(sample: list[list[float]]) -> dict[int, np.ndarray]:
    """For each length of vectors, the directions in which they differ most."""
    held: dict[int, list[list[float]]] = {}
    for v in sample:
        held.setdefault(len(v), []).append(v)
    turned = {d: units(np.array(x)) for d, x in held.items()}
    return {d: np.linalg.svd(x - x.mean(0), full_matrices=False)[2][:DIRECTIONS] for d, x in turned.items()}


def placed(classes: DataFrame, axes: dict[int, np.ndarray], width: float, kind: str) -> DataFrame:
    """(node, copies, unit, dims, at, cell): each vector's place along the directions, and its cell in a grid there."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            for d in np.unique(sizes).tolist():
                some = batch.take(pa.array(np.flatnonzero(sizes == d)))
                at = units(some.column(2).flatten().to_numpy().reshape(-1, d)) @ axes.get(d, np.eye(1, d)).T
                cell = np.floor(at[:, :SORTED] / width).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(np.full(len(at), d, np.int32)), lists(at, pa.float64()), lists(cell, pa.int32())],
                                                 names=["node", "copies", "unit", "dims", "at", "cell"])

    return classes.select("node", "copies", "unit").mapInArrow(place, f"node long, copies long, unit array<{kind}>, dims int, at array<double>, cell array<int>")


def cut(vectors: DataFrame, most: int) -> DataFrame:
    """The parts of sorted vectors, at most ``most`` in each, all of one length."""

    def part(held: list[pa.RecordBatch], dims: int) -> pa.RecordBatch:
        def numbers(name: str) -> np.ndarray:
            columns = [b.column(name) for b in held]
            return np.concatenate([(c.flatten() if pa.types.is_list(c.type) else c).to_numpy() for c in columns])

        nodes = numbers("node")
        at = numbers("at").reshape(len(nodes), -1)
        # the length is a side too, so that vectors of different length are never near
        box = [{"low": low, "high": high} for low, high in [(4.0 * dims, 4.0 * dims), *zip(at.min(0).tolist(), at.max(0).tolist())]]
        blobs = [pa.array([x.tobytes()], pa.binary()) for x in (nodes, numbers("copies"), numbers("unit"))]
        sides = pa.list_(pa.struct([("low", pa.float64()), ("high", pa.float64())]))
        return pa.RecordBatch.from_arrays([pa.array(nodes[:1]), pa.array([box], sides), *blobs], names=["first", "box", "nodes", "copies", "v"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, dims, room = [], 0, 0
        for batch in batches:
            sizes, at = batch.column("dims").to_numpy(), 0
            while at < len(sizes):
                if not room or sizes[at] != dims:
                    if held:
                        yield part(held, dims)
                    held, dims = [], int(sizes[at])
                    room = max(1, min(most, NUMBERS // dims))
                n = min(room, int(np.searchsorted(sizes[at:], dims, "right")))
                held.append(batch.slice(at, n))
                room, at = room - n, at + n
        if held:
            yield part(held, dims)

    return vectors.mapInArrow(parts, PARTS)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of each row of ``a`` and the same row of ``b``. One root of both squares leaves exact ratios exact."""
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))


def close_pairs(own: np.ndarray, other: np.ndarray, a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i of own, j of other) that are similar; ``a`` and ``b`` are their unit vectors in single precision."""
    off = (own.shape[1] + 8) * 1.2e-7  # more than rounding can change
    rough = a @ b.T
    near = rough >= cosine - off
    if not near.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    i, j = np.nonzero(near)
    good = rough[i, j] >= cosine + off
    unsure = np.flatnonzero(~good)
    for at in range(0, len(unsure), 65536):  # bounds the memory of the vectors
        s = unsure[at : at + 65536]
        good[s] = cosines(own[i[s]], other[j[s]]) >= cosine
    return i[good], j[good]


def join_parts(parts: DataFrame, cosine: float, kind: str) -> DataFrame:
    """(a, b, n): ``n`` adds to the similar vectors of ``a``; the links of ``a`` and ``b`` join all that are similar."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [np.int64, np.int64, np.float32 if kind == "float" else np.float64]
        for batch in batches:
            for row in range(batch.num_rows):
                ids, copies, v, others, weights, w = (
                    np.frombuffer(c[row].as_buffer(), t) for c, t in zip(batch.columns, types * 2))
                same = ids[0] == others[0]
                v, w = v.reshape(len(ids), -1), w.reshape(len(others), -1)
                own, other = scaled(v), scaled(w)
                a, b = units(v).astype(np.float32), units(w).astype(np.float32)
                for at in range(0, len(others), STEP):
                    s, since = slice(at, at + STEP), at if same else 0
                    i, j = close_pairs(own[since:], other[s], a[since:], b[s], cosine)
                    if same:  # each pair once
                        i, j = i[i > j], j[i > j]
                    if len(i):
                        yield links(ids[since:], copies[since:], others[s], weights[s], i, j)

    def links(ids: np.ndarray, copies: np.ndarray, others: np.ndarray, weights: np.ndarray, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
        first = np.full(len(others), len(ids))  # links of j through its first partner join them all
        np.minimum.at(first, j, i)
        through = np.unique(np.stack([ids[i], ids[first[j]]], 1), axis=0)
        seen = np.unique(j)
        a = [ids, others, through[:, 0], others[seen]]
        b = [ids, others, through[:, 1], ids[first[seen]]]
        counts = [np.bincount(i, weights[j], len(ids)), np.bincount(j, copies[i], len(others)), np.zeros(len(through)), np.zeros(len(seen))]
        a, b, counts = np.concatenate(a), np.concatenate(b), np.concatenate(counts).astype(np.int64)
        use = (counts > 0) | (a != b)
        return pa.RecordBatch.from_arrays([pa.array(x[use]) for x in (a, b, counts)], names=["a", "b", "n"])

    other = parts.toDF(*[f"other_{c}" for c in parts.columns])
    gaps = F.zip_with("box", "other_box", lambda p, q: F.greatest(p["low"] - q["high"], q["low"] - p["high"], F.lit(0.0)))
    near = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap) <= 2 - 2 * cosine + SLACK
    # two parts meet once, and each of them is first in half of its meetings
    once = (F.col("first") < F.col("other_first")) == (F.col("first").bitwiseXOR(F.col("other_first")).bitwiseAND(F.lit(1)) == 1)
    columns = ["nodes", "copies", "v", "other_nodes", "other_copies", "other_v"]
    return parts.join(other, once & near).select(*columns).mapInArrow(search, "a long, b long, n long")


def near_vectors(vectors: DataFrame, cosine: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``.

    Rows are linked if their cosine is at least ``cosine``, in double precision;
    ``component_id`` is the smallest id that links reach, and its row is kept. A vector
    that is null, empty, zero or holds a null or non-finite number links with nothing, nor
    do vectors of different length. Repeated rows are vectors that link. A row without an id
    links with nothing and is kept. Other columns of the input are left out."""
    kind = "float" if vectors.select(embedding).dtypes[0][1] == "array<float>" else "double"
    value = F.col(embedding).cast(f"array<{kind}>")
    usable = (F.col(vec_id).isNotNull() & (F.size(value) > 0) & F.exists(value, lambda x: x != 0)
              & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"),
                          F.when(F.coalesce(usable, F.lit(False)), F.transform(value, lambda x: x + F.lit(0.0).cast(kind))).alias("unit"))
    count = max(1, rows.count())
    sample = rows.where("unit is not null").sample(min(1.0, SAMPLE / count), 0).limit(2 * SAMPLE).select("unit").collect()
    rows = rows.withColumn("m1", F.when(F.col("unit").isNotNull(), F.xxhash64("unit"))).withColumn("m2", F.xxhash64(F.lit(1), "unit"))
    # copies count as one vector with a weight
    node, usable = F.xxhash64("m1", "m2").alias("node"), rows.where("unit is not null").groupBy("m1", "m2")
    spread = placed(usable.agg(F.count("*").alias("copies"), F.first("unit").alias("unit")).select(node, "copies", "unit"),
                    directions([r.unit for r in sample]), max(0.01, (2 - 2 * cosine) ** 0.5), kind)
    order = ["dims", "cell", "node"]
    parts = stored(cut(spread.repartitionByRange(-(-count // (4 * PART)), *order).sortWithinPartitions(*order), PART), "parts")
    found = stored(join_parts(parts, cosine, kind), "similar")

    classes = stored(usable.agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies")).select("m1", "m2", node, "copies", "vec"), "vectors")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    joined = components(found.where("a != b").select("a", "b"))
    known = classes.join(joined, "node", "left").join(counts, "node", "left")
    least = known.where("component is not null").groupBy("component").agg(F.min("vec").alias("least"))
    known = known.join(least, "component", "left").select(
        "m1", "m2", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("least", "vec").alias("component_id"))
    out = rows.select("vec_id", "m1", "m2").join(known, ["m1", "m2"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
