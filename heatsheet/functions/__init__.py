"""Column-level functions: text repair and exact rounding."""

from heatsheet.functions.numeric import hundredths, mean_seconds, round_ratio
from heatsheet.functions.text import (
    coerce_double,
    coerce_int,
    is_junk_number,
    iso_date_or_null,
    normalize_date,
    normalize_id,
    normalize_time,
    trim_white_space,
)

__all__ = [
    "coerce_double",
    "coerce_int",
    "hundredths",
    "is_junk_number",
    "iso_date_or_null",
    "mean_seconds",
    "normalize_date",
    "normalize_id",
    "normalize_time",
    "round_ratio",
    "trim_white_space",
]
