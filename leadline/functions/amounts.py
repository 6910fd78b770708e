"""Parsing of money amounts written with a decimal comma or point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadline.functions.text import clean, trimmed

PREMIUM_TYPE = "decimal(12,2)"


def parse_amount(c: str | Column, data_type: str = PREMIUM_TYPE) -> Column:
    """Trimmed text with every comma read as a decimal point, as a rounded decimal.

    Blank or non-numeric text (``n/a``, ``1.299,57``) is NULL, never 0; negatives stay.
    """
    return F.translate(clean(c), ",", ".").try_cast(data_type)


def parses_plainly(c: str | Column, data_type: str = PREMIUM_TYPE) -> Column:
    """True where the trimmed text is a decimal number as written (no comma accepted)."""
    return trimmed(c).try_cast(data_type).isNotNull()
