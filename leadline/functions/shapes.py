"""Format signatures of text values.

A shape replaces every ASCII digit by ``9``, each run of ASCII capitals by ``A`` and
each run of ASCII lower-case letters by ``a``; other characters stay. So
``2024-04-22`` has shape ``9999-99-99`` and ``Anna.X7@b.example`` has ``Aa.A9@a.a``.
Shapes pick the date format of a value and summarise unknown text columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadline.functions.text import col_

# How the profile shows a space inside a shape, and the shape of NULL or ''.
SPACE_MARK = "␣"
EMPTY_SHAPE = "(empty)"


def value_shape(c: str | Column) -> Column:
    """Shape of a value: digits first, then capital runs, then lower-case runs."""
    digits = F.regexp_replace(col_(c), "[0-9]", "9")
    capitals = F.regexp_replace(digits, "[A-Z]+", "A")
    return F.regexp_replace(capitals, "[a-z]+", "a")


def display_shape(c: str | Column) -> Column:
    """Shape of the untrimmed value for profiles: spaces made visible, blanks as ``(empty)``."""
    v = col_(c)
    return (F.when(v.isNull() | (v == F.lit("")), F.lit(EMPTY_SHAPE))
            .otherwise(F.translate(value_shape(v), " ", SPACE_MARK)))


def shape_regex(shape: str) -> str:
    """An anchored regex matching exactly the values of ``shape``.

    ``9`` is one digit, ``A`` a run of capitals, ``a`` a run of lower-case letters and
    every other character itself, so ``value_shape(v) == shape`` exactly when ``v``
    matches; one regex test replaces three replacement passes per value.
    """
    parts = []
    for ch in shape:
        parts.append({"9": "[0-9]", "A": "[A-Z]+", "a": "[a-z]+"}.get(ch, re.escape(ch)))
    return "^" + "".join(parts) + "$"


def has_shape(c: str | Column, shapes: list[str]) -> Column:
    """True where the value has one of ``shapes``."""
    return col_(c).rlike("|".join(f"(?:{shape_regex(s)})" for s in shapes))
