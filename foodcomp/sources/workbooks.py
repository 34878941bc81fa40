"""Scan a directory of spreadsheet workbooks (XLSX) into positional rows.

Files are listed and read by Spark's ``binaryFile`` source; only files whose
name is in the layout manifest are kept (a join on the file name), and each
workbook is parsed by ``mapInPandas`` on an executor — one workbook per
input row, since a zip archive cannot be split. An XLSX sheet is limited to
about a million rows, so a task's work is bounded. The parser keeps every
cell as text (no type inference: ``01004`` stays ``01004``), reads shared and
inline strings, skips phonetic (``rPh``) runs and places cells by their
reference, so sparse rows keep their positions.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foodcomp.functions.text import last_segment

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{" + NS["m"] + "}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")

SCAN_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("table_id", T.StringType()),
    T.StructField("priority", T.IntegerType()), T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def column_index(letters: str) -> int:
    """0-based column of a cell reference's letters (A → 0, Z → 25, AA → 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(si: ET.Element) -> str:
    """Text of a shared or inline string, without phonetic (rPh) runs."""
    phonetic = {id(t) for ph in si.iter(_M + "rPh") for t in ph.iter(_M + "t")}
    return "".join(t.text or "" for t in si.iter(_M + "t") if id(t) not in phonetic)


def _sheet_member(zf: zipfile.ZipFile, sheet: str) -> str | None:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rid = None
    for s in wb.iter(_M + "sheet"):
        if s.get("name") == sheet:
            rid = s.get("{" + NS["r"] + "}id")
    if rid is None:
        return None
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter("{" + NS["rel"] + "}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
    return None


def parse_sheet(content: bytes, sheet: str) -> Iterator[tuple[int, list]]:
    """(row_idx, cells) of every non-empty row of ``sheet``; cells keep text as stored."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        member = _sheet_member(zf, sheet)
        if member is None:
            return
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(_M + "si"):
                shared.append(_text_of(si))
        with zf.open(member) as fh:
            for _, row in ET.iterparse(fh, events=("end",)):
                if row.tag != _M + "row":
                    continue
                cells: dict[int, str] = {}
                for c in row.iter(_M + "c"):
                    m = _CELL_REF.match(c.get("r", ""))
                    if not m:
                        continue
                    kind = c.get("t")
                    if kind == "inlineStr":
                        is_ = c.find(_M + "is")
                        val = _text_of(is_) if is_ is not None else None
                    else:
                        v = c.find(_M + "v")
                        val = None if v is None else v.text
                        if kind == "s" and val is not None:
                            val = shared[int(val)]
                    if val is not None:
                        cells[column_index(m.group(1))] = val
                if cells:
                    width = max(cells) + 1
                    yield int(row.get("r")), [cells.get(i) for i in range(width)]
                row.clear()


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for rec in pdf.itertuples(index=False):
            for row_idx, cells in parse_sheet(rec.content, rec.sheet):
                out.append((rec.rel_path, rec.table_id, rec.priority, row_idx, cells))
        yield pd.DataFrame(out, columns=["path", "table_id", "priority", "row_idx", "cells"])


def scan_workbooks(spark: SparkSession, directory: str, layouts: DataFrame) -> DataFrame:
    """Rows of the layout sheet of every manifest workbook under ``directory``.

    ``path`` is the file's path relative to ``directory``; files whose name is
    not in the manifest, and sheets other than the layout's, are skipped."""
    root = directory.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.xlsx").load(root).select("path", "content"))
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(root.split(":", 1)[-1].lstrip("/")) + "/", "")
    files = files.select(rel.alias("rel_path"), "content").withColumn("_file", last_segment("rel_path"))
    lay = layouts.select(F.col("file").alias("_file"), "sheet", "table_id", "priority")
    matched = files.join(lay, "_file").select("rel_path", "content", "sheet", "table_id", "priority")
    return matched.mapInPandas(_parse_batches, SCAN_SCHEMA)
