"""Date parsing by value shape.

The exports mix three day formats in every month, and many values read validly both
month-first and day-first. Guessing per value therefore puts dates on the wrong day.
Instead the trimmed value's shape selects the one format registered for it; a value
of an unknown shape, or a day that does not exist, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadline.functions.shapes import shape_regex
from leadline.functions.text import col_, trimmed

# The registered format of each date shape (Spark datetime patterns).
DATE_FORMATS_BY_SHAPE = {
    "9999-99-99": "yyyy-MM-dd",
    "99.99.9999": "dd.MM.yyyy",
    "99/99/9999": "MM/dd/yyyy",
}

# The same shapes with slash dates read day-first, to test the month-first convention.
DAY_FIRST_FORMATS_BY_SHAPE = {
    "9999-99-99": "yyyy-MM-dd",
    "99.99.9999": "dd.MM.yyyy",
    "99/99/9999": "dd/MM/yyyy",
}


def parse_date_by_shape(c: str | Column, formats: dict[str, str] | None = None) -> Column:
    """Trim, then parse with the format of the value's shape; anything else is NULL."""
    formats = DATE_FORMATS_BY_SHAPE if formats is None else formats
    value = trimmed(c)
    expr = F.when(F.lit(False), F.lit(None).cast("date"))
    for shape_text, fmt in formats.items():
        matches = value.rlike(shape_regex(shape_text))
        branch = F.try_to_date(value, fmt)
        expr = expr.when(matches, branch)
    return expr.cast("date")


def utc_day(c: str | Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(c)) / 86_400).cast("int"))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """A real date from text parts, else NULL (no exception for 30 February).

    The year must have four digits, month and day one or two.
    """
    sized = year.rlike("^[0-9]{4}$") & month.rlike("^[0-9]{1,2}$") & day.rlike("^[0-9]{1,2}$")
    iso = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(sized, F.try_to_date(iso, "yyyy-MM-dd"))
