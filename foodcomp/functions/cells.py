"""Typing of raw spreadsheet value cells.

A cell becomes a number and an "estimated" flag, or no value:

* null, empty, ``-``, ``NaN``, ``*`` and ``…`` mean "not measured";
* ``Tr`` / ``(Tr)`` in any letter case is a trace amount, 0;
* ``(x)`` is an estimated value x;
* anything else is a number only if it is an ASCII decimal (``1e2`` is 100),
  so junk such as ``1.5d``, ``3.4†`` or full-width ``（1.5）`` gives no value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foodcomp.functions.text import col, parse_decimal, ustrip

# Cell texts that mean "no value" after trimming.
NULL_TOKENS = ["", "-", "NaN", "*", "…"]
# Trace markers, compared in lower case.
TRACE_TOKENS = ["tr", "(tr)"]


def is_wrapped(t: Column) -> Column:
    """True when the text starts with an ASCII '(' and ends with ')'."""
    return t.startswith("(") & t.endswith(")")


def unwrap(t: Column) -> Column:
    """The trimmed inside of '(…)', else the text itself."""
    return F.when(is_wrapped(t), ustrip(F.regexp_extract(t, r"(?s)^\((.*)\)$", 1))).otherwise(t)


def remark_text(raw: Column | str) -> Column:
    """A remarks cell kept as text: markers, traces and numbers give null;
    ASCII parentheses around it are removed."""
    t = ustrip(col(raw))
    inner = unwrap(t)
    return (F.when(t.isNull() | t.isin(["", "-", "NaN", "*"]), F.lit(None).cast("string"))
            .when(F.lower(t).isin(TRACE_TOKENS), F.lit(None).cast("string"))
            .when(parse_decimal(inner).isNotNull(), F.lit(None).cast("string"))
            .otherwise(inner))


def _once(*cols: Column) -> Column:
    """Compute columns once per row: the single-element ``inline`` is a
    generator, whose outputs the optimizer cannot inline into later
    expressions (a plain projection would be collapsed, repeating the work
    in every place the column is used, filters included)."""
    return F.inline(F.array(F.struct(*cols)))


def type_cells(df: DataFrame, raw: str = "raw") -> DataFrame:
    """Add ``value`` (DOUBLE or null) and ``estimated`` for the cell text in ``raw``."""
    keep = df.columns
    t = df.select(*keep, _once(ustrip(F.col(raw)).alias("_t")))
    w = t.select(*keep, "_t", _once(
        F.coalesce(is_wrapped(F.col("_t")), F.lit(False)).alias("_w"),
        unwrap(F.col("_t")).alias("_u")))
    value = (F.when(F.col("_t").isNull() | F.col("_t").isin(NULL_TOKENS), F.lit(None).cast("double"))
             .when(F.lower(F.col("_t")).isin(TRACE_TOKENS), F.lit(0.0))
             .otherwise(parse_decimal(F.col("_u"))))
    v = w.select(*keep, "_w", _once(value.alias("value")))
    return v.select(*keep, "value", (F.col("value").isNotNull() & F.col("_w")).alias("estimated"))
