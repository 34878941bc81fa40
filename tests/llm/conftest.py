"""Rows for the corpus operators: the test tables and a few odd rows made up here."""

from __future__ import annotations

import os

import pytest

#: Invented rows: nulls, blanks, repeated rows and ids, odd characters, a long text.
ODD_TEXTS = [
    (1, None), (2, ""), (3, " \n\t\x0b"), (4, "One line here\nanother line there\nshort"),
    (5, "one line here  \nSomething else entirely\nshort"), (5, "one line here  \nSomething else entirely\nshort"),
    (6, "ÄÖÜ äöü ß İ ſ 　 \x1f \x85 ends"), (7, "a b c d e f g h i j " * 300), (8, "a b c d e f g h i j " * 300 + "k"),
    (None, "One line here\nno id at all for this text"), (-3, "word " * 25), (9, "\n\n\n"), (10, "x" * 70000),
]


@pytest.fixture(scope="session")
def odd_texts(spark):
    """The invented rows, with columns whose names clash with those that operators use."""
    rows = [(i, t, None if i == 4 else "en", f"s{(i or 0) % 3}", len(t or ""), 1.5, "v", [1]) for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "n double, verdict string, lines array<int>")


@pytest.fixture(scope="session")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


@pytest.fixture(scope="session")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()
