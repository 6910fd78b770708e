"""Column expressions shared by the jobs: cleaning, shapes, dates, amounts, rates."""

from leadline.functions.amounts import parse_amount, parses_plainly
from leadline.functions.dates import (DATE_FORMATS_BY_SHAPE, DAY_FIRST_FORMATS_BY_SHAPE,
                                      date_from_parts, parse_date_by_shape)
from leadline.functions.rates import pct_1dp, per_unit_whole, wilson_bounds
from leadline.functions.shapes import display_shape, value_shape
from leadline.functions.text import (PADDING, clean, clean_lower, domain_part, is_blank,
                                     local_part, trimmed)

__all__ = [
    "DATE_FORMATS_BY_SHAPE", "DAY_FIRST_FORMATS_BY_SHAPE", "PADDING", "clean", "clean_lower",
    "date_from_parts", "display_shape", "domain_part", "is_blank", "local_part", "parse_amount",
    "parse_date_by_shape", "parses_plainly", "pct_1dp", "per_unit_whole",
    "trimmed", "value_shape", "wilson_bounds",
]
