"""Parsing of portion lists ``food:grams,food:grams,...``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from foodcomp.functions.text import col, parse_decimal, ustrip


def portion_items(spec: Column | str) -> Column:
    """Array of the items of a portion list, split at every comma (a trailing
    comma or an empty list yields an empty item)."""
    return F.split(col(spec), ",", -1)


def item_fields(item: Column | str) -> dict[str, Column]:
    """food_number, amount_g and error of one item.

    An item is trimmed and split at every colon; anything but two parts is a
    ``format`` error. The amount must be an ASCII decimal, else ``amount``.
    """
    it = ustrip(col(item))
    parts = F.split(it, ":", -1)
    two = F.size(parts) == 2
    food = ustrip(F.get(parts, 0))
    amount = parse_decimal(ustrip(F.get(parts, 1)))
    error = F.when(~two, F.lit("format")).when(amount.isNull(), F.lit("amount"))
    return {
        "food_number": F.when(two, food),
        "amount_g": F.when(error.isNull(), amount),
        "error": error,
    }
