"""The stages from documents to sequences, on invented documents with planted copies."""

from __future__ import annotations

import random

import corpus_pipeline


def invented(spark):
    """Clean documents, then exact copies of some, copies with one new line, and copies with a new word in each line."""
    draw = random.Random(11)

    def line():
        return " ".join("".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(draw.randint(2, 9))) for _ in range(60)) + "."

    clean = {i: [line() for _ in range(10)] for i in range(60)}
    docs = dict(clean)
    for i in range(8):
        docs[100 + i] = docs[200 + i] = clean[i]
        docs[300 + i] = [*clean[i + 10][:9], line()]
        docs[400 + i] = [f"{text} again" for text in clean[i + 20]]
    rows = [(i, "\n".join(x), "en", f"s{i % 3}", 0, i) for i, x in docs.items()]
    odd = [(500, None, "en", "s0", 0, 1), (501, "", None, None, 0, 1), (502, "too short", "en", "s1", 0, 1)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, n_chars long, _lines int")
    return table, {i: "\n".join(x) for i, x in clean.items()}


def test_one_whole_document_of_each_group_stays(spark):
    docs, clean = invented(spark)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "_lines"]
    kept = {r.doc_id: r for r in docs.collect()}
    assert {i: r.text for i, r in kept.items()} == clean
    assert all(r.n_chars == len(r.text) for r in kept.values())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0


def test_every_piece_is_packed(spark, tmp_path):
    docs, clean = invented(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r.doc_id for r in rows}
    assert found <= set(clean) and len(found) > 40
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
