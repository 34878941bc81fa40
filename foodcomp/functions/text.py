"""Text expressions: Unicode trimming, numeric syntax, SQL-style patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it; U+3000, the
# ideographic space used in Japanese food names, is among them.
WHITESPACE_CODES = [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODES)
# The same set as a regex character class, valid in Java and RE2 syntax.
WS = "[" + "".join(f"\\x{{{c:X}}}" for c in WHITESPACE_CODES) + "]"
NOT_WS = "[^" + WS[1:]

# An ASCII decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent. `1e2` is a number; `1.5d`, `inf` are not.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Trim leading and trailing Unicode white space (U+3000 included)."""
    return F.btrim(col(c), F.lit(WHITESPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    return F.nullif(col(c), F.lit(""))


def ustrip_or_null(c: Column | str) -> Column:
    """Trimmed text, or null when null or empty after trimming."""
    return blank_to_null(ustrip(c))


def collapse_ws(c: Column | str) -> Column:
    """Replace each run of Unicode white space by one ASCII space, then trim."""
    return ustrip(F.regexp_replace(col(c), WS + "+", " "))


def is_decimal(c: Column | str) -> Column:
    return col(c).rlike(DECIMAL_RE)


def parse_decimal(c: Column | str) -> Column:
    """The number an ASCII decimal text denotes, else null (never raises)."""
    c = col(c)
    return F.when(is_decimal(c), c.try_cast("double"))


def fold_ascii(c: Column | str) -> Column:
    """Lower-case A-Z only; every other character, full-width letters included, is kept."""
    return F.translate(col(c), UPPER_ASCII, LOWER_ASCII)


def last_segment(path: Column | str) -> Column:
    """File name of a slash-separated path."""
    return F.element_at(F.split(col(path), "/"), -1)


def like_regex(pattern: Column | str) -> Column:
    """Regex equivalent of a LIKE pattern used as 'contains': ``%`` any run, ``_`` one
    character, no escape character, every other character literal."""
    escaped = F.regexp_replace(col(pattern), r"([\\\^\$\.\|\?\*\+\(\)\[\]\{\}])", r"\\$1")
    body = F.replace(F.replace(escaped, F.lit("%"), F.lit(".*")), F.lit("_"), F.lit("."))
    return F.concat(F.lit("(?s)"), body)


def has_wildcard(pattern: Column | str) -> Column:
    p = col(pattern)
    return p.contains("%") | p.contains("_")


def contains_pattern(text: Column | str, pattern: Column | str) -> Column:
    """True when ``text`` contains ``pattern`` under LIKE rules with A-Z folded.

    Patterns without wildcards use a plain substring test; the others a regex
    compiled from the pattern (Spark caches it while the pattern repeats).
    """
    t = fold_ascii(text)
    p = fold_ascii(pattern)
    return F.when(has_wildcard(p), F.rlike(t, like_regex(p))).otherwise(F.instr(t, p) > 0)
