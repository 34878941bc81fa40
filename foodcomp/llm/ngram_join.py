"""Documents whose sets of word n-grams have a large Jaccard similarity.

A linked document has few n-grams of its own, which a fixed quarter of all n-grams
shows already; most documents leave there. N-grams that the same documents hold are
merged into one weighted element. The elements have one global order, rare ones first,
and each set is stored in it. Sets that share an element early in that order meet: first
as short sketches, which show most that have no similar set there, then those that are
left in full. A task puts them in a prefix tree and searches it for each set: overlap is counted
once for all sets below a node, and subtrees whose remaining length cannot reach the
similarity are left out."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from foodcomp.llm.bloom import in_filter
from foodcomp.llm.common import lists, shingle_codes, small_batches, stored, texts, word_codes
from foodcomp.llm.components import components

#: One n-gram in so many is looked at before whole sets are.
SAMPLE = 4
#: Sets that share an element meet in blocks of about this many.
BLOCK = 4096
#: Size of the filter of ids whose whole sets are read; a fuller one only lets more sets through to an exact join.
FILTER_BITS = 1 << 27


def ngrams(text: bytes, size: int) -> np.ndarray:
    """Codes of the distinct runs of ``size`` words; a shorter text is one run, an empty one has none."""
    codes = word_codes(text.lower().split())
    return np.unique(shingle_codes(codes, min(size, len(codes)) or size))


def marks(sets: list[np.ndarray]) -> list[pa.Array]:
    """Two integers that name each set's contents."""
    both = np.frombuffer(b"".join(xxh3_128_digest(s.tobytes()) for s in sets), np.int64).reshape(-1, 2)
    return [pa.array(both[:, 0]), pa.array(both[:, 1])]


def summaries(rows: DataFrame, size: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngrams(t, size) for t in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()), *marks(sets),
                 lists([s[s % np.uint64(SAMPLE) == 0].view(np.int64) for s in sets], pa.int64())],
                names=["doc_id", "n", "m1", "m2", "sample"])

    return rows.mapInArrow(read, "doc_id long, n long, m1 long, m2 long, sample array<long>")


def sketch(grams: np.ndarray) -> np.ndarray:
    """One bit for each remainder of the n-grams' codes: whether an odd number of them has it.

    Two sketches differ in no more bits than their sets differ in n-grams. The number of
    bits is a power of two that grows with the set."""
    bits = 1 << max(6, (len(grams) - 1).bit_length())
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def folded(words: np.ndarray, size: int) -> np.ndarray:
    """The sketch that the same set would have in ``size`` words."""
    while len(words) > size:
        words = words[: len(words) // 2] ^ words[len(words) // 2 :]
    return words


def id_filter(ids: DataFrame) -> np.ndarray:
    """``FILTER_BITS`` packed bits, of which each ``doc`` sets the one that its hash names."""
    bit = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS)) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in parts.toLocalIterator():  # FILTER_BITS in all, whatever the corpus's size
        out[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def whole_sets(rows: DataFrame, size: int, wanted: np.ndarray) -> DataFrame:
    """The sets of all documents whose id is in the filter ``wanted``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_filter(wanted, batch.column(2).to_numpy().view(np.uint64))))
            sets = [ngrams(t, size) for t in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *marks(sets), pa.array(map(len, sets), pa.int64()), lists([sketch(s).view(np.int64) for s in sets], pa.int64()),
                 lists([s.view(np.int64) for s in sets], pa.int64())],
                names=["doc_id", "m1", "m2", "n", "sketch", "grams"])

    return rows.withColumn("code", F.xxhash64("doc_id")).mapInArrow(read, "doc_id long, m1 long, m2 long, n long, sketch array<long>, grams array<long>")


def needed(n, other, percent: int):
    """The least overlap of two sets of these sizes that makes them similar."""
    return -(-percent * (n + other) // (100 + percent))


def may_link(sizes: np.ndarray, groups: np.ndarray, sketches: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets, by ascending size, have one of another group here that their sketches allow to be similar."""
    found = np.zeros(len(sizes), bool)
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for width, places in groupby(range(len(sizes)), lambda i: len(sketches[i])):
        places = list(places)
        start = places[0]
        short = np.stack([folded(s, width) for s in sketches[start : ends[places[-1]]]])
        for i in places:
            others = i + 1 + np.flatnonzero((groups[i + 1 : ends[i]] != groups[i]) & ~(found[i] & found[i + 1 : ends[i]]))
            if len(others):
                differ = np.bitwise_count(short[i - start] ^ short[others - start]).sum(axis=1, dtype=np.int64)
                both = sizes[i] + sizes[others]
                near = others[differ <= both - 2 * needed(sizes[i], sizes[others], percent)]
                found[near] = True
                found[i] |= len(near) > 0
    return found


def with_partners(keys: DataFrame, percent: int) -> DataFrame:
    """The rows of (gram, i, j, docs, doc, at, n, group, sketch) whose set may be similar to one of another group that it meets."""

    def check(table: pa.Table) -> pa.Table:
        table = table.sort_by("n").combine_chunks()
        sketches = table.column("sketch").combine_chunks()
        words, ends = sketches.values.to_numpy().view(np.uint64), sketches.offsets.to_numpy()
        kept = may_link(table.column("n").to_numpy(), table.column("group").to_numpy(), [words[a:b] for a, b in zip(ends, ends[1:])], percent)
        return table.select(["gram", "i", "j", "docs", "doc", "at"]).filter(pa.array(kept))

    return keys.groupBy("gram", "i", "j").applyInArrow(check, "gram long, i int, j int, docs long, doc long, at int")


class Node:
    """A node of the prefix tree, with the elements that lead to it from its parent; what lies below is summed up for pruning."""

    __slots__ = ("items", "weights", "below", "members", "fewest", "longest", "one", "mixed")

    def __init__(self, items: np.ndarray, weights: np.ndarray):
        self.items, self.weights = items, weights
        self.below: dict[int, Node] = {}
        self.members: list[tuple[int, int]] = []
        self.fewest, self.longest, self.one, self.mixed = 1 << 62, 0, None, False


class PrefixTree:
    """Sets as ordered, weighted elements. ``add`` joins a set's group with those of similar sets in the tree.

    Sets that links already join count as one group: a subtree that holds only sets of
    the searching set's own group is left out, since it can join nothing new."""

    def __init__(self, percent: int):
        self.percent, self.up = percent, {}
        self.root = Node(np.empty(0, np.int64), np.empty(0, np.int64))

    def group(self, doc: int) -> int:
        up = self.up
        while up[doc] != doc:
            up[doc] = doc = up[up[doc]]
        return doc

    def add(self, doc: int, n: int, items: np.ndarray, weights: np.ndarray) -> None:
        if doc in self.up:
            return
        self.up[doc] = doc
        self.search(doc, n, items, weights)
        self.insert(doc, n, items, weights)

    def search(self, doc: int, n: int, items: np.ndarray, weights: np.ndarray) -> None:
        order = np.argsort(items)
        known, left = items[order], int(weights.sum()) - np.cumsum(weights)
        stack = [(self.root, 0, int(weights.sum()))]
        while stack:
            node, overlap, rest = stack.pop()
            if node.one is None or (not node.mixed and self.group(node.one) == self.group(doc)):
                continue
            if overlap + min(rest, node.longest) < needed(n, node.fewest, self.percent):
                continue
            at = np.minimum(np.searchsorted(known, node.items), len(known) - 1)
            shared = order[at[known[at] == node.items]]
            if len(shared):
                overlap, rest = overlap + int(weights[shared].sum()), int(left[shared[-1]])
            for other, size in node.members:
                if overlap >= needed(n, size, self.percent) and self.group(other) != self.group(doc):
                    self.up[self.group(other)] = self.group(doc)
            stack += [(child, overlap, rest) for child in node.below.values()]

    def insert(self, doc: int, n: int, items: np.ndarray, weights: np.ndarray) -> None:
        node, at = self.root, 0
        while True:
            node.fewest, node.longest = min(node.fewest, n), max(node.longest, int(weights[at:].sum()))
            if node.one is None:
                node.one = doc
            elif not node.mixed and self.group(node.one) != self.group(doc):
                node.mixed = True
            at += len(node.items)
            if at == len(items):
                node.members.append((doc, n))
                return
            first = int(items[at])
            child = node.below.get(first)
            if child is None:
                child = node.below[first] = Node(items[at:], weights[at:])
            else:
                both = min(len(child.items), len(items) - at)
                differ = np.flatnonzero(child.items[:both] != items[at : at + both])
                both = int(differ[0]) if len(differ) else both
                if both < len(child.items):
                    child = node.below[first] = self.split(child, both)
            node = child

    def split(self, node: Node, at: int) -> Node:
        """A new parent of ``node`` that takes its first ``at`` elements."""
        upper = Node(node.items[:at], node.weights[:at])
        upper.fewest, upper.longest, upper.one, upper.mixed = node.fewest, node.longest, node.one, node.mixed
        node.longest -= int(upper.weights.sum())
        node.items, node.weights = node.items[at:], node.weights[at:]
        upper.below[int(node.items[0])] = node
        return upper


def tree_links(placed: DataFrame, percent: int) -> DataFrame:
    """(a, b): each set a that links join to others with the same ``key``, and the set b that stands for all of them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            items, weights = (batch.column(c).values.to_numpy() for c in ("items", "weights"))
            starts, more = (batch.column(c).offsets.to_numpy() for c in ("items", "weights"))
            for i, (key, doc, n) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("key", "doc", "n")))):
                yield tuple(key.values()), doc, n, items[starts[i] : starts[i + 1]], weights[more[i] : more[i + 1]]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(rows(batches), lambda r: r[0]):
            tree = PrefixTree(percent)
            for _, doc, n, items, weights in group:
                tree.add(doc, n, items, weights)
            found = [(doc, tree.group(doc)) for doc in tree.up if tree.group(doc) != doc]
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return placed.repartition("key").sortWithinPartitions("key", "doc").mapInArrow(search, "a long, b long")


def early_elements(ordered: DataFrame, percent: int) -> DataFrame:
    """(doc, at, docs, gram): the elements of which two similar sets share the first that they share at all.

    A similar set lacks at most ``100 - percent`` hundredths of this one, so they share an
    element before that much has passed."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column("items")
            docs, grams, weights = (items.values.field(c).to_numpy() for c in ("docs", "gram", "weight"))
            ends = items.offsets.to_numpy()
            owners, places, uses = [], [], []
            for i, (doc, n) in enumerate(zip(batch.column("doc").to_pylist(), batch.column("n").to_pylist())):
                own = weights[ends[i] : ends[i + 1]]
                before = n - int(own.sum()) + np.cumsum(own) - own
                early = np.flatnonzero(before <= n * (100 - percent) // 100)
                owners.append(np.full(len(early), doc))
                places.append(early)
                uses.append(early + ends[i])
            if owners:
                use = np.concatenate(uses)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(owners), pa.int64()), pa.array(np.concatenate(places), pa.int32()),
                                                  pa.array(docs[use]), pa.array(grams[use])], names=["doc", "at", "docs", "gram"])

    return ordered.mapInArrow(find, "doc long, at int, docs long, gram long")


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the sets of (doc, n, sketch, grams), enough to join all that are similar."""
    grams = sets.select("doc", F.explode("grams").alias("gram"))
    holders = [F.count("*").alias("docs"), F.bit_xor(F.xxhash64("doc")).alias("x1"), F.bit_xor(F.xxhash64(F.lit(1), "doc")).alias("x2")]
    common = grams.groupBy("gram").agg(*holders).where("docs > 1")
    elements = common.groupBy("docs", "x1", "x2").agg(F.min("gram").alias("gram"), F.count("*").cast("int").alias("weight"))
    held = grams.join(elements.select("gram", "docs", "weight"), "gram")
    ordered = stored(held.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("docs", "gram", "weight"))).alias("items"))
                     .join(sets.select("doc", "n"), "doc"), "ordered")
    early = stored(early_elements(ordered, percent), "early")
    # where the same sets would meet at several elements, the first is enough
    meetings = (early.withColumnRenamed("docs", "order").groupBy("order", "gram").agg(*holders).where("docs > 1")
                .groupBy("docs", "x1", "x2").agg(F.min(F.struct("order", "gram")).alias("first")).select("first.gram", "docs"))
    blocks = F.ceil(F.col("docs") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc"), blocks).cast("int")
    keys = (early.select("doc", "at", "gram").join(meetings, "gram")
            .select("doc", "at", "gram", "docs", block.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
            .select("doc", "at", "gram", "docs", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def links(keys: DataFrame) -> DataFrame:
        tail = F.slice("items", F.col("at") + 1, F.size("items"))
        placed = (keys.join(ordered, "doc").select(F.struct("gram", "i", "j").alias("key"), "doc", "n", tail.alias("tail"))
                  .select("key", "doc", "n", F.col("tail.gram").alias("items"), F.col("tail.weight").alias("weights")))
        return stored(tree_links(placed, percent), "links")

    short = sets.select("doc", "n", "sketch")
    keys = stored(with_partners(keys.join(short, "doc").withColumn("group", F.col("doc")), percent), "meetings")
    # similar sets mostly meet many times: join them where most sets meet, then look only for links between the groups
    widest = F.max(F.struct("docs", F.expr("i = j").alias("own"), "gram", "i", "j", "at")).alias("widest")
    first = links(keys.groupBy("doc").agg(widest).select("doc", "widest.*"))
    groups = short.join(first.select(F.col("a").alias("doc"), "b"), "doc", "left").withColumn("group", F.coalesce("b", "doc")).drop("b")
    return first.union(links(with_partners(keys.join(groups, "doc"), percent)))


def group_similar(documents: DataFrame, size: int = 4, percent: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``documents``.

    Two documents are linked if the Jaccard similarity of their sets of ``size``-word
    runs is at least ``percent`` / 100; ``component_id`` is the smallest id that links
    reach. Words end at ASCII white space, and A-Z count as lower case. A text of fewer
    words is one run. A null, empty or blank text has no run and is its own component.
    Repeated rows are linked. A row without an id has no component and links nothing.
    Other columns of the input are left out."""
    small_batches(documents.sparkSession)
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = stored(summaries(rows, size), "sets")
    named = known.where("n > 0 and doc_id is not null")
    classes = stored(named.groupBy("m1", "m2").agg(F.min("doc_id").alias("doc"), F.min("n").alias("n")), "classes")
    node = F.xxhash64("m1", "m2").alias("node")
    holders = named.select(node, F.explode("sample").alias("gram")).groupBy("gram").agg(F.min("node").alias("node"), F.max("node").alias("other"))
    alone = holders.where("node = other").groupBy("node").agg(F.count("*").alias("alone"))
    likely = (classes.withColumn("node", node).join(alone, "node", "left")
              .where(100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("n")).select("m1", "m2", "doc"))
    likely = stored(likely, "likely")
    # one id may hold several texts; the marks pick the one that stands for its class
    found = whole_sets(rows, size, id_filter(likely)).withColumnRenamed("doc_id", "doc").dropDuplicates(["doc", "m1", "m2"])
    sets = stored(found.join(likely, ["doc", "m1", "m2"]).select(node.alias("doc"), "n", "sketch", "grams"), "candidates")
    joined = components(similar_sets(sets, percent))
    named_classes = classes.withColumn("node", node).join(joined, "node", "left")
    # links of documents with one id, too, go through that id
    smallest = named_classes.groupBy("component").agg(F.min("doc").alias("least")).where("component is not null")
    final = named_classes.join(smallest, "component", "left").select("m1", "m2", F.coalesce("least", "doc").alias("component_id"))
    return (known.select("doc_id", "n", "m1", "m2").join(final, ["m1", "m2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def keep_one(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``documents`` less all but the smallest id of each group of similar ones.

    Rows that repeat an id with the same text are one document and are all kept if it
    is; rows without an id are kept."""
    groups = group_similar(documents, doc_id=doc_id, text=text, **options)
    gone = groups.where("component_id < doc_id").select(F.col("doc_id").alias("_gone")).distinct()
    return documents.join(gone, documents[doc_id] == gone["_gone"], "left_anti")
