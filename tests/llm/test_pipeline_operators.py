"""The operators on documents against direct versions of their rules."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foodcomp.llm import common, lines, mixing, ngram_join, packing, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def brute_components(rows, size, percent):
    """Component of each row by comparing all sets that share an n-gram."""
    sets = []
    for _, t in rows:
        w = WORD.findall(lower(t))
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else ({tuple(w)} if w else set()))
    held = defaultdict(list)
    for i, s in enumerate(sets):
        for g in s:
            held[g].append(i)
    up = list(range(len(rows)))

    def top(i):
        while up[i] != i:
            i = up[i]
        return i

    for i, s in enumerate(sets):
        for j, both in Counter(j for g in s for j in held[g] if j < i).items():
            if 100 * both >= percent * (len(s) + len(sets[j]) - both) and None not in (rows[i][0], rows[j][0]):
                up[top(i)] = top(j)
    least = defaultdict(lambda: None)
    for i, (d, _) in enumerate(rows):
        if d is not None:
            least[top(i)] = d if least[top(i)] is None else min(d, least[top(i)])
    return [(d, len(s), least[top(i)] if d is not None else None) for i, ((d, _), s) in enumerate(zip(rows, sets))]


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_similar_documents_equal_all_pairs(documents, odd_texts, size, percent):
    for table in (documents, odd_texts):
        rows = [tuple(r) for r in table.select("doc_id", "text").collect()]
        got = ngram_join.group_similar(table, size, percent)
        assert Counter(map(tuple, got.collect())) == Counter(brute_components(rows, size, percent))


def test_similar_sets_in_blocks(spark, monkeypatch):
    """A chain of sets, each close to the next only, stays joined when its group is split."""
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    rows = [(i, " ".join(f"w{j}" for j in range(i, i + 60))) for i in range(60)]
    rows += [(100 + i, " ".join([f"p{j}" for j in range(80)] + [f"own{i}"] * 6)) for i in range(40)]
    got = ngram_join.group_similar(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert Counter(map(tuple, got.collect())) == Counter(brute_components(rows, 4, 85))


def test_no_documents(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert ngram_join.group_similar(none).count() == 0 and lines.dedup_lines(none).count() == 0
    assert quality.judge(none).count() == 0 and packing.pack(none, vocabulary).count() == 0
    assert mixing.mix(none, [F.col("lang")], [F.lit(1)], F.col("tokens")).count() == 0


def test_one_document_of_each_group_stays(odd_texts):
    kept = ngram_join.keep_one(odd_texts, size=5, percent=80)
    assert kept.columns == odd_texts.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[7] == 1 and 8 not in ids and ids[5] == 2 and ids[None] == 1 and ids[1] == ids[2] == ids[3] == 1


def brute_lines(rows, min_chars=10):
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", lower(line))
    held = defaultdict(set)
    for d, t in rows:
        for line in (t or "").split("\n"):
            if d is not None and len(key(line)) >= min_chars:
                held[key(line)].add(d)
    out = []
    for d, t in rows:
        old = (t or "").split("\n")
        new = [x for x in old if d is None or len(held.get(key(x), ())) < 2 or min(held[key(x)]) == d]
        out.append((d, "\n".join(new), len(old), len(old) - len(new)))
    return Counter(out)


@pytest.mark.parametrize("filter_bits", [1 << 20, 1 << 23])
def test_repeated_lines_equal_a_dictionary(documents, odd_texts, filter_bits):
    for table in (documents, odd_texts):
        got = lines.dedup_lines(table, filter_bits=filter_bits, into="cut")
        assert [c for c in got.columns if c != "cut"] == table.columns
        want = brute_lines([tuple(r) for r in table.select("doc_id", "text").collect()])
        assert Counter(map(tuple, got.select("doc_id", "text", "cut.n_lines", "cut.n_dropped").collect())) == want


def brute_measures(text):
    text = text or ""
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        repeated += bool(WORD.search(line)) and line in seen
        seen.add(line)
    runs = defaultdict(list)
    for i in range(len(words) - 7):
        runs[tuple(words[i : i + 8])].append(i)
    inside = {j for at in runs.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_quality_measures(documents, odd_texts):
    for table in (documents, odd_texts):
        for r in quality.judge(table, into="q").select("text", "q.*").collect():
            want = brute_measures(r.text)
            assert tuple(r[m] for m in quality.MEASURES) == want
            assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
            assert not (r.kept and r.base_failed)


def test_a_failing_host_is_judged_strictly(spark):
    """Invented hosts: one fails nine times in ten, one is new, one is good."""
    good, noisy = "plain words that differ each time " * 1 + " ".join(f"n{i}" for i in range(30)), " ".join(f"#{i}" for i in range(30))
    rows = [("bad", "junk")] * 90 + [("bad", noisy)] * 5 + [("bad", good)] * 5 + [("new", "junk"), ("new", noisy)] + [("fine", good)] * 99 + [("fine", noisy)]
    table = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    kept = Counter((r.source, r.text) for r in quality.keep_good(table).collect())
    assert kept == {("bad", good): 5, ("fine", good): 99}


def test_the_rate_of_a_host_sets_its_limits(spark):
    """Invented hosts: one is full of texts with many symbols, the other has one of each kind."""
    words = [f"w{i}" for i in range(90)]
    good, tagged = " ".join(words), " ".join(["#" * 20, *words])  # 20 symbols in 91 words
    junk, echo = " ".join(["#" * 45, *words]), " ".join(words + words[:10])  # a fifth of the words in repeated runs
    rows = [("tags", tagged)] * 80 + [("tags", good)] * 20 + [("fine", good)] * 97 + [("fine", t) for t in (tagged, junk, echo)]
    table = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    kept = Counter((r.source, r.text) for r in quality.keep_good(table).collect())
    assert kept == {("tags", good): 20, ("fine", good): 97, ("fine", tagged): 1, ("fine", echo): 1}


def test_packed_pieces_hold_all_ids(documents, odd_texts, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    for table, capacity in ((documents, 4096), (odd_texts, 256)):
        got = packing.pack(table, vocabulary, capacity).collect()
        want = Counter()
        for d, t in table.select("doc_id", "text").collect():
            ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
            want.update((d, i // capacity, i, len(p), zlib.crc32(p.tobytes())) for i in range(0, len(ids), capacity) for p in [ids[i : i + capacity]])
        assert Counter(tuple(r)[:5] for r in got) == want
        sequences = defaultdict(list)
        for r in got:
            sequences[r.sequence_id].append((r.offset, r.length))
        for places in sequences.values():
            places.sort()
            assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= capacity
        large = sum(r.length for r in got)
        assert len(sequences) <= -(-large // capacity) * 1.05 + 1


def test_letter_case_counts_in_special_tokens_and_before_marks(vocabulary):
    """Invented words, alone and in a text, each with the ids that the tokenizer gives it."""
    tokenizer, known = Tokenizer.from_str(vocabulary), packing.WordIds(vocabulary)
    odd = ["<|ENDOFTEXT|>", "<|endoftext|>", "a<|EndOfText|>B.", "J\u030c", "aJ\u030cB,", "H\u0331.", "Word", "WORD.", "Caf\u00e9", "\u00c9COLE", "A<|B", "X.<|"]
    texts = [*odd, " ".join(odd), "Plain WORDS, 3.5 of them... (Some) end.\nOthers, don't. a., b.", "\u00c9T\u00c9. \u00c9t\u00e9, \u00fc.", "", " \n"]
    for text, ids in known.of_texts((t, t.encode()) for t in texts):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_plain_words_are_encoded_by_the_model_alone(vocabulary):
    """Invented words of all Latin letters get the tokenizer's ids without its slower steps."""
    tokenizer, known, slow = Tokenizer.from_str(vocabulary), packing.WordIds(vocabulary), []

    class Recorded:
        model = tokenizer.model

        def encode(self, text, **options):
            slow.extend(text.split())
            return tokenizer.encode(text, **options)

    known.tokenizer = Recorded()
    letters = [chr(c) for c in [*range(ord("a"), ord("z") + 1), *range(0xE0, 0x100)] if c != 0xF7]
    text = " ".join(a + b for a in letters for b in letters) + " r2d2 half-way"
    (_, ids), = known.of_texts([(1, text.encode())])
    assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(slow) == ["half-way", "r2d2"]


@pytest.mark.parametrize("operator", [quality.keep_good, lines.dedup_lines, ngram_join.group_similar])
def test_workers_get_few_texts_at_once(spark, odd_texts, operator):
    def largest():
        sizes = spark.range(0, 3000, 1, 1).mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], names=["id"]) for b in batches), "id long")
        return max(r.id for r in sizes.collect())

    before = spark.conf.get(common.BATCH_SETTING, None)
    try:
        spark.conf.unset(common.BATCH_SETTING)
        operator(odd_texts)
        assert largest() == 1000
        spark.conf.set(common.BATCH_SETTING, "700")
        operator(odd_texts)
        assert largest() == 700
    finally:
        spark.conf.unset(common.BATCH_SETTING) if before is None else spark.conf.set(common.BATCH_SETTING, before)


@pytest.mark.parametrize("capacity", [10, 64, 4096])
def test_plan_places_every_length(capacity):
    draw = np.random.default_rng(capacity)
    counts = Counter(draw.integers(1, capacity + 1, 3000).tolist()) + Counter({capacity: 500, 1: 50})
    plan = packing.Plan(counts, capacity)
    fill, placed = np.zeros(plan.sequences, int), Counter()
    for length, first, n, each, sequence, offset in sorted(plan.runs, key=lambda r: r[5]):
        used = slice(sequence, sequence + n // each)
        assert (fill[used] == offset).all()
        fill[used] += each * length
        placed[length] += n
    for length, runs in groupby(sorted(plan.runs), key=lambda r: r[0]):
        ends = [(first, first + n) for _, first, n, *_ in runs]
        assert [a for a, _ in ends] == [0, *[b for _, b in ends[:-1]]]
    assert placed == counts and fill.max() <= capacity and (fill > 0).all()


def test_mixture_follows_the_weights(spark):
    """Invented leaves: a short source leaves its surplus to its sibling first."""
    rows = [(f"{d}", s, w) for d, s, w in [("x", "a", 100), ("x", "b", 4000), ("y", "c", 4000), ("y", None, 4000)]]
    table = spark.createDataFrame([(i, d, s, "word " * 10) for d, s, w in rows for i in range(w // 10)], "doc_id long, top string, leaf string, text string")
    got = mixing.mix(table, [F.col("top"), F.col("leaf")], [F.lit(1), F.lit(1)], F.lit(4000), max_epochs=2, into="times")
    words = {(r.top, r.leaf): r.n for r in got.groupBy("top", "leaf").agg(F.sum("times").alias("n")).collect()}
    assert words == {("x", "a"): 20, ("x", "b"): 180, ("y", "c"): 100, ("y", None): 100}


def test_long_documents_leave_the_budget_to_others(spark):
    """Invented leaves: eight with one long document among short ones, and one with a single document."""
    rows = [(100 * s + i, f"s{s}", "word " * (600 if i == 0 else 10)) for s in range(8) for i in range(41)]
    table = spark.createDataFrame(rows, "doc_id long, leaf string, text string")
    got = mixing.mix(table, [F.col("leaf")], [F.lit(1)], F.lit(1600))
    assert Counter((r.leaf, len(r.text.split())) for r in got.collect()) == {(f"s{s}", 10): 20 for s in range(8)}
    single = table.where("doc_id = 0")
    assert [mixing.mix(single, [F.col("leaf")], [F.lit(1)], F.lit(n)).count() for n in (540, 240)] == [1, 0]


def test_mixture_epochs_and_odd_rows(odd_texts):
    everything = mixing.mix(odd_texts, [F.col("lang"), F.col("source")], [F.lit(1), F.lit(1)], F.col("tokens") * 3, max_epochs=3)
    assert {r.epochs for r in everything.collect()} == {3}
    nothing = mixing.mix(odd_texts, [F.col("lang")], [F.lit(None)], F.col("tokens"))
    assert nothing.count() == 0


@pytest.mark.parametrize("size", [1, 60, 300, 5000])
def test_sketches_never_hide_a_similar_set(size):
    rng = np.random.default_rng(size)
    base = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
    for lost in range(0, size, max(1, size // 40)):
        other = base[lost:]
        n, both = np.array([len(other), size]), [ngram_join.sketch(other), ngram_join.sketch(base)]
        if 100 * len(other) >= 85 * size:
            assert ngram_join.may_link(n, np.array([1, 2]), both, 85).all()
        assert not ngram_join.may_link(n, np.array([1, 1]), both, 85).any()
