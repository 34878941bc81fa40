"""Mixing of sources to target weights, by budgets that pass down a tree.

The tree's levels are columns, such as domain, language and source. A budget of
tokens is shared among a node's children by weight. A child that has too little text
gives its surplus to its siblings; only what they cannot take is left to its parent's
siblings. A leaf spends its budget on whole epochs and then on a prefix of one more,
each in an order of its own that the seed fixes. Documents too long for the rest of the
budget come last in that order, so that they don't shut out others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foodcomp.llm.common import free_name, stored

#: The first bits of a document's place in the order; sums over them locate the end of a prefix.
PREFIX_BITS = 14


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def shared(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """``nodes`` with ``budget``: their parent's ``given``, by ``weight``, up to ``room`` each."""
    full_at = F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf")))
    order = Window.partitionBy(*parent).orderBy("full_at", *[c for c in nodes.columns if c.startswith("level_")])
    before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    ranked = nodes.withColumn("full_at", full_at).withColumn("share", F.try_divide(F.col("given") - before, weights))
    # the first child that its share does not fill sets the share of all after it
    share = F.min(F.when(F.col("full_at") > F.col("share"), F.struct("full_at", F.negate("share").alias("minus")))).over(Window.partitionBy(*parent))
    budget = F.when(F.col("full_at") <= F.col("share"), F.col("room")).otherwise(-F.col("_share")["minus"] * F.col("weight"))
    return (ranked.withColumn("_share", share).withColumn("budget", F.coalesce(budget, F.lit(0.0)))
            .drop("full_at", "share", "_share"))


def leaf_budgets(leaves: DataFrame, weights: list[Column], budget: Column, max_epochs: int) -> DataFrame:
    """(level_0 ..., tokens, budget) for each leaf of (level_0 ..., tokens).

    ``weights`` holds, for each level, a node's weight among its siblings, in terms of the
    level columns down to its own and of ``tokens``; null or negative counts as none.
    ``budget`` is computed from the ``tokens`` of the whole tree."""
    levels = [c for c in leaves.columns if c.startswith("level_")]
    room = F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0)
    nodes = leaves.withColumn("room", F.col("tokens") * float(max_epochs))
    by_depth = []
    for depth in range(len(levels), 0, -1):
        nodes = (nodes.groupBy(*levels[:depth]).agg(F.sum("tokens").alias("tokens"), F.sum("room").alias("room"))
                 .withColumn("weight", F.greatest(F.coalesce(weights[depth - 1].cast("double"), F.lit(0.0)), F.lit(0.0)))
                 .withColumn("room", room))
        by_depth.insert(0, nodes)
    top = by_depth[0].agg(F.sum("tokens").alias("tokens")).select(budget.cast("double").alias("given"))
    out = shared(by_depth[0].join(F.broadcast(top)), [])  # one row
    for depth, nodes in enumerate(by_depth[1:], 1):
        up = out.select(*[F.col(c).alias("up_" + c) for c in levels[:depth]], F.col("budget").alias("given"))
        same = [F.col(c).eqNullSafe(F.col("up_" + c)) for c in levels[:depth]]
        out = shared(nodes.join(up, same).drop(*["up_" + c for c in levels[:depth]]), levels[:depth])
    return out.select(*levels, "tokens", "budget")


def mix(documents: DataFrame, levels: list[Column], weights: list[Column], budget: Column, max_epochs: int = 4,
        seed: int = 0, doc_id: str = "doc_id", text: str = "text", into: str = "epochs") -> DataFrame:
    """The documents that the mixture uses, with a column, named by ``into``, of how often.

    ``levels`` are the tree's columns from the top, ``weights`` and ``budget`` are those of
    :func:`leaf_budgets`; the column ``tokens`` in them counts words. The last epoch of a
    leaf ends before or after the document that crosses the budget, whichever is closer to it.
    Null is a level value
    like any other. Documents without words take no budget: they go with a prefix that
    passes them, and a leaf without any words gives nothing.
    Rows with the same id share their place and are taken together, unless only some of them
    are too long for the rest of the budget."""
    tokens, row = free_name(documents, "_tokens"), free_name(documents, "_leaf")
    names = [f"level_{i}" for i in range(len(levels))]
    counted = documents.withColumn(tokens, word_count(F.col(text)))
    leaf = [c.alias(n) for c, n in zip(levels, names)]
    sizes = stored(counted.select(*leaf, F.col(tokens).alias("tokens"), F.col(doc_id).cast("long").alias("doc_id")), "sizes")
    budgets = leaf_budgets(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")), weights, budget, max_epochs)
    whole = F.coalesce(F.floor(F.try_divide(F.col("budget") + 1e-6, F.col("tokens"))), F.lit(0))
    budgets = stored(budgets.withColumn("whole", whole).withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens"))
                     .drop("tokens"), "budgets")

    def same(a: str, b: str) -> list[Column]:
        return [F.col(f"{a}.{n}").eqNullSafe(F.col(f"{b}.{n}")) for n in names]

    def place(whole_epochs: Column, key: Column, too_long: Column) -> Column:
        half = F.lit(1 << 62)  # negative places for what fits, the others for what is too long
        return F.shiftright(F.xxhash64(F.lit(seed), whole_epochs, key), 1) + F.when(too_long, half).otherwise(-half)

    head = F.shiftright("place", 64 - PREFIX_BITS)
    placed = (sizes.alias("s").join(budgets.alias("b"), same("s", "b"))
              .select("s.*", "rest", place(F.col("whole"), F.col("doc_id"), F.col("s.tokens") > F.col("rest")).alias("place")).withColumn("head", head))
    heads = placed.groupBy(*names, "head").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    upto = F.sum("tokens").over(Window.partitionBy(*names).orderBy("head"))
    last = (heads.withColumn("upto", upto).where("upto > rest").groupBy(*names)
            .agg(F.min(F.struct("head", (F.col("upto") - F.col("tokens")).alias("before"))).alias("at")))
    inside = (placed.alias("p").join(last.alias("l"), [*same("p", "l"), F.col("p.head") == F.col("l.at.head")])
              .groupBy(*[f"p.{n}" for n in names], "place").agg(F.sum("p.tokens").alias("tokens"), F.first("rest").alias("rest"),
                                                               F.first("l.at.before").alias("before")))
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("place"))
    closer = "upto <= rest or upto - rest < rest - (upto - tokens)"
    ends = inside.withColumn("upto", upto).where(closer).groupBy(*names).agg(F.max("place").alias("end"))
    cuts = (budgets.alias("b").join(last.alias("l"), same("b", "l"), "left").join(ends.alias("e"), same("b", "e"), "left")
            .select(F.struct(*[f"b.{n}" for n in names], "b.whole", "b.rest", "l.at.head", "e.end").alias(row)))
    cuts = stored(cuts, "cuts")  # so Spark knows their size, and shuffles no texts to join few leaves

    cut = F.col(row)
    at = place(cut["whole"], F.col(doc_id).cast("long"), F.col(tokens) > cut["rest"])
    first_bits = F.shiftright(at, 64 - PREFIX_BITS)
    inside = (first_bits < cut["head"]) | ((first_bits == cut["head"]) & (at <= cut["end"]))
    partial = F.when((cut["rest"] > 0) & inside, 1).otherwise(0)
    joined = counted.join(cuts, [c.eqNullSafe(cut[n]) for c, n in zip(levels, names)])
    return joined.withColumn(into, (cut["whole"] + partial).cast("int")).where(F.col(into) > 0).drop(tokens, row)
