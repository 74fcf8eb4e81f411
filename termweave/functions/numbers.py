"""Parsing of the raw ``n`` parameter of top-N requests."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit, by rule."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_tables()


def decimal_digits_value(n: Column) -> tuple[Column, Column]:
    """(valid, value) of a string made only of Unicode decimal digits.

    Valid means non-null, non-empty and only digits (no sign, blank, point or
    exponent; superscripts are not decimal digits). The value is exact as
    decimal(38,0) and null when it needs more digits.
    """
    valid = F.coalesce(n.rlike(r"^\p{Nd}+\z"), F.lit(False))
    ascii_digits = F.translate(n, _DIGITS_FROM, _DIGITS_TO)
    stripped = F.regexp_replace(ascii_digits, r"^0+(?=.)", "")
    value = F.when(valid & (F.length(stripped) <= 38), stripped.try_cast("decimal(38,0)"))
    return valid, value
