"""Chat turns with typed content as training text.

A turn's parts are visited in order: text is written out, and an image, a recording or
a document becomes a numbered placeholder, with its reference and the number of tokens
that it expands to recorded beside. Strings in texts that look like the template's own
marks are escaped, and :func:`turns` reads everything back. A turn is formatted by
itself; a conversation is its turns, one after another."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodcomp.llm.common import free_name

START, END = "<|im_start|>", "<|im_end|>\n"
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
FORMATTED = ("struct<text:string,loss:array<struct<start:int,end:int>>,"
             "attachments:array<struct<type:string,ref:string,tokens:bigint>>,expanded_tokens:bigint>")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    r"""No ``<|`` stays: a backslash goes between the two, or one more where some are."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, content) of each turn; placeholders in the content stay."""
    for role, content in TURN.findall(formatted):
        yield unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)), unescape(content)


class Visitor:
    """Builds one turn from its parts. A part of unknown type is an error, not dropped."""

    def __init__(self, role: str | None, learned: bool):
        # escaped for marks first, then for the line end that closes the role
        name = escape(role or "").replace("\\", "\\\\").replace("\n", "\\n")
        self.pieces, self.learned = [START, name, "\n"], learned
        self.size = sum(map(len, self.pieces))
        self.unwritten: list[str] = []
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type'] or 'text'}")(part)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.size += len(text)

    def visit_text(self, part: dict) -> None:
        self.unwritten.append(part["text"] or "")

    def finish_text(self) -> None:
        """Texts in a row are escaped as one, since a mark could begin in one and end in the next."""
        begin = self.size
        self.write(escape("".join(self.unwritten)))
        self.unwritten.clear()
        if self.learned and self.size > begin:
            self.loss.append({"start": begin, "end": self.size})

    def attach(self, part: dict, tokens: float) -> None:
        self.finish_text()
        self.write(f"<|{part['type']}:{len(self.attachments)}|>")
        self.attachments.append({"type": part["type"], "ref": part["ref"], "tokens": max(1, math.ceil(tokens))})

    def visit_image(self, part: dict) -> None:
        """One token for each tile of 28 by 28 pixels."""
        self.attach(part, math.ceil((part["width"] or 0) / 28) * math.ceil((part["height"] or 0) / 28))

    def visit_audio(self, part: dict) -> None:
        """25 tokens a second."""
        self.attach(part, 25 * (part["seconds"] or 0))

    def visit_document(self, part: dict) -> None:
        """1,024 tokens a page."""
        self.attach(part, 1024 * (part["pages"] or 0))

    def result(self) -> dict:
        self.finish_text()
        return {"text": "".join(self.pieces) + END, "loss": self.loss, "attachments": self.attachments,
                "expanded_tokens": sum(a["tokens"] for a in self.attachments)}


def text_parts(text: str):
    """A column of content parts that hold nothing but the text."""
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
                            F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages")))


def format_turns(messages: DataFrame, role: str = "role", content: str = "content", learned: tuple[str, ...] = ("assistant",),
                 into: str = "formatted") -> DataFrame:
    """``messages`` and a column, named by ``into``: a struct of the turn's ``text``, the spans
    of it that ``loss`` counts (texts of ``learned`` roles), ``attachments`` and ``expanded_tokens``.

    ``content`` is an array of ``PART`` structs. A null role or text is empty, and so is null
    content; a null part is left out. Repeated rows are formatted alike. A column with the name
    ``into`` is replaced."""

    @F.arrow_udf(FORMATTED)
    def formatted(roles: pa.Array, contents: pa.Array) -> pa.Array:
        rows = []
        for who, parts in zip(roles.to_pylist(), contents.to_pylist()):
            visitor = Visitor(who, who in learned)
            for part in parts or ():
                if part is not None:
                    visitor.visit(part)
            rows.append(visitor.result())
        places = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        attached = pa.list_(pa.struct([("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))
        return pa.array(rows, pa.struct([("text", pa.string()), ("loss", places), ("attachments", attached), ("expanded_tokens", pa.int64())]))

    return messages.withColumn(into, formatted(F.col(role), F.col(content).cast(f"array<{PART}>")))


def read_back(formatted: DataFrame, conversation: str = "conv_id", turn: str = "turn", column: str = "formatted") -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars) of each conversation.

    Everything is read from the formatted text: the digest of roles and texts, each
    followed by a line end, and that of the text under the loss spans. Turns count in the
    order of ``turn``, then of their text. Rows without a conversation's id form one. A
    conversation's digests need its turns in order, so one task reads them as a stream, a
    turn at a time; nothing is gathered."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, group in groupby(rows(batches), lambda r: r[0]):
            n = chars = learned = 0
            every, loss = hashlib.sha256(), hashlib.sha256()
            for _, text, spans in group:
                chars += len(text)
                for role, content in turns(text):
                    n += 1
                    every.update(f"{role}\n{content}\n".encode())
                for span in spans:
                    under = unescape(text[span["start"] : span["end"]])
                    learned += len(under)
                    loss.update(under.encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "n_turns": n, "turns_sha256": every.hexdigest(), "loss_chars": learned,
                                               "loss_sha256": loss.hexdigest(), "formatted_chars": chars}],
                                             pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    order = free_name(formatted, "_turn")
    read = formatted.select(F.col(conversation).cast("long").alias("conv_id"), F.col(column)["text"].alias("text"),
                            F.col(column)["loss"].alias("loss"), F.col(turn).alias(order))
    ordered = read.repartition("conv_id").sortWithinPartitions("conv_id", order, "text").drop(order)
    return ordered.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
