"""Column functions that repair typed spreadsheet values.

Every function takes and returns a ``Column`` and is built only from Spark's
built-in expressions, so it stays inside whole-stage code generation and runs
on the executors next to the data.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: the separators (\p{Z}) plus the ASCII and C1 controls
# tab, line feed, vertical tab, form feed, carriage return and next line.
WHITE_SPACE_CLASS = r"[\p{Z}\t\n\x0B\f\r\x85]"

ID_PREFIX = "swmr"


@lru_cache(maxsize=1)
def unicode_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, in code-point order."""
    digits = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.digit(d)) for d in digits)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind (tab and no-break space too)."""
    ws = WHITE_SPACE_CLASS
    return F.regexp_replace(_col(c), f"^{ws}+|{ws}+$", "")


def ascii_digits(c: Column | str) -> Column:
    """Rewrite decimal digits of any script as ASCII digits; other characters are kept."""
    src, dst = unicode_digit_map()
    return F.translate(_col(c), src, dst)


def normalize_id(c: Column | str, prefix: str = ID_PREFIX, width: int = 2) -> Column:
    """Repair a typed ID such as ``' swmr001\\t'`` to ``swmr01``.

    The value is trimmed of Unicode white space. When the rest is ``prefix``
    followed only by decimal digits (any script), the number is rewritten in
    ASCII without leading zeros and left-padded with zeros to ``width``.
    Anything else is returned trimmed; NULL stays NULL. Most IDs are typed
    right; one look tells, and only the others are taken apart.
    """
    c = _col(c)
    trimmed = trim_white_space(c)
    number = F.regexp_replace(ascii_digits(F.substring(trimmed, len(prefix) + 1, 1 << 30)), "^0+", "")
    padded = F.when(F.length(number) < width, F.lpad(number, width, "0")).otherwise(number)
    is_id = trimmed.rlike("^" + prefix + r"\p{Nd}+\z")
    is_right = c.rlike(f"^{prefix}[1-9][0-9]{{{max(width - 1, 0)},}}\\z")
    return F.when(is_right, c).when(is_id, F.concat(F.lit(prefix), padded)).otherwise(trimmed)


def normalize_date(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` becomes ``YYYY-MM-DD``; every other value passes through unchanged."""
    c = _col(c)
    is_datetime = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(is_datetime, F.substring(c, 1, 10)).otherwise(c)


_TWELVE_HOUR = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? (AM|PM)\z"


def normalize_time(c: Column | str) -> Column:
    """12-hour time text (``5:30 PM``, ``6:07:30 PM``) becomes 24-hour ``HH:MM:SS``.

    Hours must be 1 to 12; 12 AM is hour 00 and 12 PM hour 12. Seconds default
    to ``00``. Any other text, 24-hour ``HH:MM:SS`` included, is unchanged.
    """
    c = _col(c)
    hour = F.regexp_extract(c, _TWELVE_HOUR, 1).try_cast("int")
    minute = F.regexp_extract(c, _TWELVE_HOUR, 2)
    second = F.regexp_extract(c, _TWELVE_HOUR, 4)
    meridiem = F.regexp_extract(c, _TWELVE_HOUR, 5)
    hour24 = (hour % 12) + F.when(meridiem == "PM", 12).otherwise(0)
    converted = F.concat_ws(
        ":",
        F.lpad(hour24.cast("string"), 2, "0"),
        minute,
        F.when(second == "", "00").otherwise(second),
    )
    matches = c.rlike(_TWELVE_HOUR) & hour.between(1, 12)
    return F.when(matches, converted).otherwise(c)


def iso_date_or_null(c: Column | str) -> Column:
    """A valid calendar date written exactly ``YYYY-MM-DD`` as a date; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _number(c: Column | str) -> Column:
    """The finite number that a cell's text spells out, as a double; anything else gives NULL."""
    text = trim_white_space(c)
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def coerce_int(c: Column | str) -> Column:
    """Spreadsheet text to an integer: empty gives NULL, numbers truncate through a double.

    ``'13'``, ``'13.0'`` and ``'13.9'`` all give 13. Text that is not a finite number, and
    numbers beyond a long, give NULL here; :func:`is_junk_number` flags the former.
    """
    return _number(c).try_cast("long")


def coerce_double(c: Column | str) -> Column:
    """Spreadsheet text to a double: empty gives NULL, junk gives NULL (see :func:`is_junk_number`)."""
    return _number(c)


def is_junk_number(c: Column | str) -> Column:
    """True for non-empty text that does not read as a finite number."""
    return F.nullif(trim_white_space(c), F.lit("")).isNotNull() & _number(c).isNull()
