"""Column expressions for cleaning exported text.

Exports pad values with spaces, tabs and no-break spaces; all of them count as
padding. A value that is empty after trimming is treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every exported value: space, tab, no-break space.
PADDING = " \t\u00a0"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The value without padding at either end; NULL stays NULL."""
    return F.trim(col_(c), F.lit(PADDING))


def clean(c: str | Column) -> Column:
    """Trimmed value, with a blank or empty value as NULL."""
    t = trimmed(c)
    return F.when(t != F.lit(""), t)


def clean_lower(c: str | Column) -> Column:
    """Trimmed, lower-cased (Unicode) value, blank as NULL: the customer key for e-mails."""
    return F.lower(clean(c))


def is_blank(c: str | Column) -> Column:
    """True for NULL or a value that is empty after trimming."""
    return clean(c).isNull()


def local_part(email: str | Column) -> Column:
    """Text before the first '@', or the whole value if it has none."""
    return F.substring_index(col_(email), "@", 1)


def domain_part(email: str | Column) -> Column:
    """Text after the first '@', or '' if there is none."""
    e = col_(email)
    pos = F.instr(e, "@")
    return F.when(pos > 0, F.substring(e, pos + 1, F.length(e))).otherwise(F.lit(""))
