"""Whitening of vectors with distributed block matrices.

Vectors are in fixed point, so their sums and their squared distances from the mean are
exact in any order. The distinct ones are dealt to the blocks of a matrix by their hash.
It is centred and multiplied with its own transpose for the scatter, whose eigenvectors
are small enough for one machine, and multiplied with those for the components."""

from __future__ import annotations

from functools import reduce
from math import ceil, sqrt
from operator import add

import numpy as np
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foodcomp.llm.common import stored

#: Distinct vectors in a block, about, and blocks that a task multiplies.
BLOCK, BLOCKS = 1024, 16
#: Eigenvalues below this share of the largest are rounding errors: no component has them.
SMALLEST = 1e-11
RESULT = ("component int, n long, deviation long, whitened double, explained double, identity_error double")


def fixed_point(embedding: str, scale: int, offset: int) -> Column:
    """``floor(scale * x) + offset`` of each entry, held within 2 ** 62; null if one is null or not finite."""
    value = F.col(embedding).cast("array<double>")
    bound = float(1 << 62)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(value, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(bound)), F.lit(-bound))) + offset))


def block_matrix(blocks: RDD, rows: int, columns: int) -> BlockMatrix:
    """``blocks`` is of ((row, column), array); all have one size."""
    return BlockMatrix(blocks.mapValues(lambda a: DenseMatrix(*a.shape, a.ravel("F"))), rows, columns)


def scatter(blocks: RDD, number: int, rows: int, dims: int) -> np.ndarray:
    """The sum of each block's transpose times itself.

    Left and right blocks are placed so that the product is a square of partial sums, each of
    a few blocks. So no task adds up all of them."""
    side = ceil(sqrt(ceil(number / BLOCKS)))
    left = block_matrix(blocks.map(lambda b: ((b[0], b[0] % side), b[1])), rows, dims)
    right = block_matrix(blocks.map(lambda b: ((b[0], b[0] // side % side), b[1])), rows, dims)
    return left.transpose().multiply(right).blocks.map(lambda b: b[1].toArray()).treeReduce(add)


def project(blocks: RDD, number: int, rows: int, weights: np.ndarray) -> RDD:
    """(block, array) of each block times ``weights``, by a product that is a square of blocks too."""
    side = ceil(sqrt(number))
    left = block_matrix(blocks.map(lambda b: (divmod(b[0], side), b[1])), rows, len(weights))
    right = block_matrix(blocks.context.parallelize([((i, i), weights) for i in range(side)]), *weights.shape)
    return left.multiply(right).blocks.map(lambda b: (b[0][0] * side + b[0][1], b[1].toArray()))


def whitened_space(vectors: DataFrame, dims: int, components: int) -> DataFrame:
    """(m1, m2) of each distinct vector of one length, with the columns of ``RESULT`` for each component."""
    fit = vectors.where(F.size("vector") == dims).groupBy("m1", "m2").agg(F.first("vector").alias("vector"))
    fit = stored(fit, "distinct_vectors")
    n = fit.count()
    sums = [int(r.total) for r in fit.select(F.posexplode("vector").alias("at", "x"))
            .groupBy("at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("total")).orderBy("at").collect()]  # a row for each dimension
    total = F.lit([s if abs(s) < 1 << 63 else None for s in sums]).cast("array<bigint>")
    mean = F.lit([s / n for s in sums])

    number = ceil(n / BLOCK)
    beside = F.transform(F.arrays_zip(F.col("vector").alias("x"), total.alias("total"), mean.alias("mean")), lambda v: F.struct(
        F.try_subtract(F.try_multiply(v["x"], F.lit(n).cast("long")), v["total"]).alias("exact"), (v["x"] - v["mean"]).alias("near")))
    centred = fit.select("m1", "m2", F.pmod("m1", F.lit(number)).cast("int").alias("block"), beside.alias("v")).select(
        "m1", "m2", "block", F.transform("v", lambda v: F.coalesce(v["exact"] / n, v["near"])).alias("centred"),
        F.aggregate("v", F.lit(0).cast("long"), lambda acc, v: F.try_add(acc, F.try_multiply(v["exact"], v["exact"]))).alias("deviation"))
    # a hash deals the vectors, so no block holds many more than the others
    members = F.array_sort(F.collect_list(F.struct("m1", "m2", "deviation", "centred")))
    dealt = stored(centred.repartition(ceil(number / BLOCKS), "block").groupBy("block").agg(members.alias("members")), "blocks")
    rows = dealt.agg(F.max(F.size("members"))).first()[0]

    def padded(row) -> tuple[int, np.ndarray]:
        block = np.zeros((rows, dims))
        block[: len(row.members)] = [m.centred for m in row.members]
        return row.block, block

    blocks = dealt.select("block", F.expr("transform(members, m -> named_struct('centred', m.centred))").alias("members")).rdd.map(padded)
    values, axes = np.linalg.eigh(scatter(blocks, number, rows, dims) / n)
    values, axes = values[::-1], axes[:, ::-1]
    used = int((values[:components] > SMALLEST * max(values[0], 0)).sum())
    if not used:
        return vectors.sparkSession.createDataFrame([], f"m1 long, m2 long, {RESULT}")

    def numbered(block: tuple[int, np.ndarray]) -> list[tuple]:
        return [(block[0], at, row) for at, row in enumerate(block[1].tolist())]

    projected = project(blocks, number, rows, axes[:, :used] / np.sqrt(values[:used])).flatMap(numbered)
    parts = vectors.sparkSession.createDataFrame(projected, "block int, at int, whitened array<double>", verifySchema=False)
    known = dealt.select("block", F.posexplode("members").alias("at", "m")).select("block", "at", "m.m1", "m.m2", "m.deviation")
    out = stored(known.join(parts, ["block", "at"]).drop("block", "at"), "whitened")

    pairs = [(i, j) for i in range(used) for j in range(i, used)]
    errors = out.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(x - (i == j)) for x, (i, j) in zip(errors, pairs))
    share = F.lit([float(v) for v in values[:used] / values.sum()])
    each = out.select("m1", "m2", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select("m1", "m2", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(share, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))


def whiten(vectors: DataFrame, components: int = 16, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """A row for each row of ``vectors`` and each component, up to ``components``, from the largest eigenvalue on.

    ``vector`` is an array of integers. Mean and covariance count each distinct vector once:
    ``n`` is their number, ``deviation`` the sum of (n * x - sum) ** 2 over the dimensions, null
    where that is beyond a long. ``whitened`` is x less the mean on the component, divided by
    its standard deviation, ``explained`` the component's share of all variance, and
    ``identity_error`` how far the covariance of what is whitened is from the identity.

    Rows whose vector is null or holds a null are left out. Vectors of different length
    belong to spaces of their own. A space has no more components than dimensions in which
    its vectors differ, so that of a single vector gives no row. Repeated rows and ids give
    rows each. Other columns of the input are left out."""
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<bigint>").alias("vector"))
    rows = stored(rows.where(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
                  .select("vec_id", "vector", F.xxhash64("vector").alias("m1"), F.xxhash64(F.lit(1), "vector").alias("m2")), "vectors")
    spaces = [whitened_space(rows, r.dims, components) for r in rows.select(F.size("vector").alias("dims")).distinct().collect()]
    empty = vectors.sparkSession.createDataFrame([], f"m1 long, m2 long, {RESULT}")
    return rows.select("vec_id", "m1", "m2").join(reduce(DataFrame.union, spaces, empty), ["m1", "m2"]).drop("m1", "m2")
