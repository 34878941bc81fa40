"""Fingerprints of texts that tell how much two versions share.

A text's paragraphs become 64-bit digests, and its fingerprint is an invertible Bloom
lookup table of them: each digest is added to three cells, which hold a count, an
exclusive or of digests and one of their checks. Subtracting two tables leaves what only
one text has. Peeling recovers it: a cell that holds a single digest gives it away, it is
taken out of its other cells, and that may leave single digests there. Where too many
differ for that, larger tables of both texts are subtracted, until all digests come out.

Everything is column expressions on one row, so nothing is shuffled, and a text may be of
any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foodcomp.llm.common import free_name

#: A table has three groups of so many cells, a power of two. A larger table is several, each for a share of the digests.
GROUP = 8
#: Digests in a share of a larger table, at most on average.
LOAD = 8
#: Tables tried for a share. Each has other cells and twice as many as the last, so the chance that all fail is negligible.
TRIES = 20
#: Rounds of peeling; a table that needs more counts as too small.
ROUNDS = 12
#: A line with more than white space, or a piece of it that ends a sentence after 60 characters or more.
PARAGRAPH = r"[^\n]{60,}?[.!?](?=\s)|[^\n]*\S[^\n]*"
CELLS = "array<struct<n:int,digest:bigint,check:int>>"


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def paragraphs(text: Column) -> Column:
    """The distinct digests of a text's paragraphs; none for null."""
    return F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def entry(digest: Column, n: Column, salt: Column) -> Column:
    """A digest with its check and the numbers of its cells, one in each group."""
    def placed(at: Column) -> Column:
        cells = [(F.shiftrightunsigned(at, 8 * g).bitwiseAND(GROUP - 1) + g * GROUP).cast("int").alias(name) for g, name in enumerate("xyz")]
        return F.struct(digest.alias("digest"), n.alias("n"), F.hash(digest).alias("check"), *cells)
    return let(F.xxhash64(salt, digest), placed)


def table(digests: Column, salt: Column) -> Column:
    """The cells of some digests; ``salt`` decides which digests meet in a cell."""
    def cells(entries: Column) -> Column:
        def group(g: int, name: str) -> Column:
            def cell(i: Column) -> Column:
                return let(F.filter(entries, lambda e: e[name] == i), lambda here: F.struct(
                    F.size(here).alias("n"), F.aggregate(here, F.lit(0).cast("long"), lambda acc, e: acc.bitwiseXOR(e["digest"])).alias("digest"),
                    F.aggregate(here, F.lit(0), lambda acc, e: acc.bitwiseXOR(e["check"])).alias("check")))
            return F.transform(F.sequence(F.lit(g * GROUP), F.lit((g + 1) * GROUP - 1)), cell)
        return F.concat(*[group(g, name) for g, name in enumerate("xyz")]).cast(CELLS)

    return let(F.transform(digests, lambda d: entry(d, F.lit(1), salt)), cells)


def subtract(a: Column, b: Column) -> Column:
    """The table of what only one of two texts has; counts are negative for the second."""
    return F.zip_with(a, b, lambda x, y: F.struct((x["n"] - y["n"]).alias("n"), x["digest"].bitwiseXOR(y["digest"]).alias("digest"),
                                                  x["check"].bitwiseXOR(y["check"]).alias("check"))).cast(CELLS)


def peel(cells: Column, salt: Column) -> Column:
    """The digests in a table made with ``salt``, or null if it is too small for them."""
    def singles(cells: Column) -> Column:
        found = F.filter(cells, lambda c: (F.abs(c["n"]) == 1) & (F.hash(c["digest"]) == c["check"]))
        return F.array_distinct(F.transform(found, lambda c: entry(c["digest"], c["n"], salt)))

    def state(cells: Column, out: Column) -> Column:
        return F.struct(cells.alias("cells"), out.alias("out"), singles(cells).alias("singles"))

    def take_out(now: Column, _: Column) -> Column:
        def rest(c: Column, i: Column) -> Column:
            return F.aggregate(F.filter(now["singles"], lambda f: (f["x"] == i) | (f["y"] == i) | (f["z"] == i)), c, lambda acc, f: F.struct(
                (acc["n"] - f["n"]).alias("n"), acc["digest"].bitwiseXOR(f["digest"]).alias("digest"), acc["check"].bitwiseXOR(f["check"]).alias("check")))

        return F.when(F.size(now["singles"]) == 0, now).otherwise(
            let(F.transform(now["cells"], rest).cast(CELLS), lambda left: state(left, F.concat(now["out"], now["singles"]["digest"]))))

    start = let(cells, lambda c: state(c, F.array().cast("array<bigint>")))
    return let(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, take_out), lambda s: F.when(F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0)), s["out"]))


def shares(digests: Column, halvings: Column, first: int) -> Column:
    """The digests dealt to 2 ** ``halvings`` lists by their bits from ``first`` on."""
    def halve(lists: Column, bit: Column) -> Column:
        def side(d: Column) -> Column:
            return F.call_function("shiftrightunsigned", d, bit + first).bitwiseAND(1)
        return F.flatten(F.transform(lists, lambda one: F.array(F.filter(one, lambda d: side(d) == 0), F.filter(one, lambda d: side(d) == 1))))

    return F.aggregate(F.slice(F.sequence(F.lit(0), halvings), F.lit(1), halvings), F.array(digests), halve)


def all_of(parts: Column) -> Column:
    """The digests of all parts, or null if one is null."""
    return let(parts, lambda p: F.when(F.forall(p, lambda one: one.isNotNull()), F.flatten(p)))


def recovered(a: Column, b: Column, salt: Column) -> Column:
    return peel(subtract(table(a, salt), table(b, salt)), salt)


def differing(a: Column, b: Column) -> Column:
    """The digests that only one of two lists has, recovered from the difference of their tables.

    The first tables are the fingerprints themselves. Larger ones are made for as many
    digests as both lists have, and a share that still fails gets ever larger ones."""
    def enlarge(x: Column, y: Column) -> Column:
        def attempt(found: Column, step: Column) -> Column:
            parts = F.zip_with(shares(x, step - 1, 32), shares(y, step - 1, 32), lambda v, w: recovered(v, w, step))
            return F.coalesce(found, all_of(parts))
        return F.aggregate(F.sequence(F.lit(1), F.lit(TRIES)), F.lit(None).cast("array<bigint>"), attempt)

    halvings = F.greatest(F.lit(0), F.ceil(F.log2((F.size(a) + F.size(b)) / LOAD))).cast("int")
    return F.coalesce(recovered(a, b, F.lit(0)), all_of(F.zip_with(shares(a, halvings, 0), shares(b, halvings, 0), enlarge)))


def as_text(cells: Column) -> Column:
    """A table in 512 characters."""
    digits = F.transform(cells, lambda c: F.concat(F.lpad(F.hex(c["n"]), 8, "0"), F.lpad(F.hex(c["digest"]), 16, "0"),
                                                   F.right(F.lpad(F.hex(c["check"]), 16, "0"), F.lit(8))))
    return F.translate(F.base64(F.unhex(F.array_join(digits, ""))), "\r\n", "")


def compare(versions: DataFrame, text: str, others: dict[str, str], into: str = "fingerprints") -> DataFrame:
    """``versions`` and a struct, named by ``into``: the fingerprint of ``text`` and, for each
    entry (name, column) of ``others``, ``name`` with that text's fingerprint and ``near_name``.

    The latter is the share of both texts' paragraphs that both have: 1 if they have the
    same ones, also none, and 0 if they share nothing. Order and repetition of paragraphs
    don't count. A null text is empty, and so is one of white space. Equal texts have equal
    fingerprints, and repeated rows equal results. A column named like ``into`` is replaced."""
    names = {c: free_name(versions, f"_{i}") for i, c in enumerate([text, *others.values()])}
    found = versions.select("*", *[paragraphs(F.col(c)).alias(n) for c, n in names.items()])

    def print_of(column: str) -> Column:
        return as_text(table(F.col(names[column]), F.lit(0)))

    def likeness(column: str) -> Column:
        a, b = F.col(names[text]), F.col(names[column])
        total = F.size(a) + F.size(b)
        return F.when(total == 0, 1.0).otherwise(1 - F.size(differing(a, b)) / total)

    parts = [print_of(text).alias("fingerprint")]
    for name, column in others.items():
        parts += [print_of(column).alias(name), likeness(column).alias(f"near_{name}")]
    return found.withColumn(into, F.struct(*parts)).drop(*names.values())
