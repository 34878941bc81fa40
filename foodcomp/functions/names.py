"""Parsers for food names, written as column expressions.

Names look like ``＜鳥肉類＞　にわとり　［若どり・主品目］　むね　皮なし　生``: an optional
full-width angle-bracketed category, a base name, an optional square-bracketed
sub-category and free detail. Several generations of parsing rules exist; each
function below documents the rule it implements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from foodcomp.functions.text import NOT_WS, WS, blank_to_null, col, collapse_ws, ustrip, ustrip_or_null


def hierarchy(name: Column | str) -> dict[str, Column]:
    """Canonical hierarchy stored with foods: category, subcategory, base_name, detail.

    A leading ``＜…＞`` is the category; the rest (after white space) is parsed. Its
    first ``［`` opens the sub-category, which reaches to the last ``］`` before any
    ASCII ``]``; the text before is the base name and the text after it the detail.
    Without such a pair, the first white-space separated token is the base name and
    the remainder the detail. Empty parts are null.
    """
    n = ustrip(col(name))
    has_cat = n.rlike("^＜[^＞]+＞")
    category = F.when(has_cat, F.regexp_extract(n, "^＜([^＞]+)＞", 1))
    rest = F.when(has_cat, F.regexp_extract(n, f"(?s)^＜[^＞]+＞{WS}*(.*)", 1)).otherwise(n)
    before = F.substring_index(rest, "［", 1)
    opened = F.substr(rest, F.length(before) + 2)
    reach = F.substring_index(opened, "]", 1)
    has_sub = F.contains(reach, F.lit("］"))
    inside = F.left(reach, F.length(reach) - F.length(F.substring_index(reach, "］", -1)) - 1)
    subcategory = F.when(has_sub, blank_to_null(inside))
    base_name = F.when(has_sub, ustrip_or_null(before)).otherwise(
        blank_to_null(F.regexp_extract(rest, f"^({NOT_WS}*)", 1)))
    detail = F.when(has_sub, ustrip_or_null(F.substr(opened, F.length(inside) + 2))).otherwise(
        blank_to_null(F.regexp_extract(rest, f"(?s)^{NOT_WS}*{WS}+(.*)$", 1)))
    return {"category": category, "subcategory": subcategory,
            "base_name": base_name, "detail": detail}


def path_parts(name: Column | str) -> dict[str, Column]:
    """Older left-to-right split into subgroup, category and item.

    The first ``＜…＞`` anywhere is the subgroup and only the text after it is
    kept; then likewise for the first ``［…］`` (content not returned). The kept
    text splits at U+3000: the first piece is the category, the remaining pieces
    joined with U+3000 the item. Empty parts are null.
    """
    n = ustrip(col(name))
    has_sub = n.rlike("＜.+?＞")
    subgroup = F.when(has_sub, F.regexp_extract(n, "＜(.+?)＞", 1))
    rest1 = F.when(has_sub, ustrip(F.regexp_extract(n, "(?s)＜.+?＞(.*)$", 1))).otherwise(n)
    has_grp = rest1.rlike("［.+?］")
    rest2 = F.when(has_grp, ustrip(F.regexp_extract(rest1, "(?s)［.+?］(.*)$", 1))).otherwise(rest1)
    pieces = F.split(rest2, "　", -1)
    category = ustrip_or_null(F.get(pieces, 0))
    item = ustrip_or_null(F.array_join(F.slice(pieces, F.lit(2), F.size(pieces)), "　"))
    return {"subgroup": subgroup, "category": category, "item": item}


def facets(name: Column | str) -> dict[str, Column]:
    """Bracketed facets for search aliases: category ``＜…＞``, subcategory ``（…）``
    and subgroup ``［…］``, each the first shortest match; every copy of the
    bracketed text is deleted before the next facet is looked for. base_name is
    the white-space collapsed remainder. Missing parts are empty strings."""
    n = F.coalesce(col(name), F.lit(""))
    out: dict[str, Column] = {}
    for key, (o, c) in (("category", ("＜", "＞")), ("subcategory", ("（", "）")),
                        ("subgroup", ("［", "］"))):
        whole = F.regexp_extract(n, f"{o}.+?{c}", 0)
        out[key] = F.regexp_extract(n, f"{o}(.+?){c}", 1)
        n = F.when(whole != "", F.replace(n, whole, F.lit(""))).otherwise(n)
    out["base_name"] = collapse_ws(n)
    return out


def legacy_metadata(name: Column | str) -> dict[str, Column]:
    """The two oldest name-metadata layouts.

    (a) group_a is the first ``［…］`` content (may be empty); the text after the
    last ``］`` (or the whole name) splits at U+3000 into category_a and item_a.
    (b) A leading ``＜…＞`` (kept with brackets, up to the first ``＞``) is
    subgroup_b and the text after the last ``＞`` continues; a leading ``［…］``
    of the remaining text (with or without a subgroup) is category_b and the text
    after its last ``］`` is name_b.
    """
    n = ustrip(col(name))
    group_a = F.when(n.rlike("［.*?］"), F.regexp_extract(n, "［(.*?)］", 1))
    tail = F.when(n.contains("］"), ustrip(F.substring_index(n, "］", -1))).otherwise(n)
    pieces = F.split(tail, "　", -1)
    category_a = F.get(pieces, 0)
    item_a = F.get(pieces, 1)
    has_b = n.startswith("＜") & n.contains("＞")
    subgroup_b = F.when(has_b, F.concat(F.substring_index(n, "＞", 1), F.lit("＞")))
    rest = F.when(has_b, ustrip(F.substring_index(n, "＞", -1))).otherwise(n)
    has_c = rest.startswith("［") & rest.contains("］")
    category_b = F.when(has_c, F.concat(F.substring_index(rest, "］", 1), F.lit("］")))
    name_b = F.when(has_c, ustrip(F.substring_index(rest, "］", -1))).otherwise(rest)
    return {"group_a": group_a, "category_a": category_a, "item_a": item_a,
            "subgroup_b": subgroup_b, "category_b": category_b, "name_b": name_b}
