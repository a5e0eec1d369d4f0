"""Lenient number conversions for text that landed from files.

Spark's ANSI mode throws on malformed text, and ``try_cast`` returns NULL for
``'12.7'`` where a non-ANSI cast truncates it to 12. These helpers give the
truncating behaviour on every session setting, as plain column expressions
that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, then digits with an optional fraction, or a
# bare fraction such as '.5'. At least one digit is required.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# A plain whole number: optional sign and digits only.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncated_integer_text(text: Column | str) -> Column:
    """Trimmed decimal text cut to its sign and integer digits, else NULL.

    ``' -12.7 '`` gives ``'-12'`` and ``'.5'`` gives ``'0'``.
    """
    t = F.trim(_col(text))
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(PLAIN_DECIMAL), whole)


def lenient_int(value: Column | str) -> Column:
    """Whole units from decimal text, truncated toward zero; NULL if not a plain
    decimal or outside the 32-bit range. Numeric input is cast with ``try_cast``."""
    return truncated_integer_text(value).try_cast("int")


def digits_to_long(value: Column | str) -> Column:
    """Trimmed text that is an optional sign and digits, as a 64-bit number.

    Any other text ('02134-1234', '', '1.5') or an overflow gives NULL; leading
    zeros are dropped ('02134' gives 2134).
    """
    t = F.trim(_col(value))
    return F.when(t.rlike(PLAIN_INTEGER), t).try_cast("bigint")


def plain_digits_to_long(value: Column | str) -> Column:
    """Trimmed text of ASCII digits only, as a 64-bit number; a sign gives NULL."""
    t = F.trim(_col(value))
    return F.when(t.rlike(r"^[0-9]+\z"), t).try_cast("bigint")


def integer_key(value: Column | str) -> Column:
    """A text account id read as an integer join key: trimmed, leading zeros
    ignored, NULL when it is not a whole number (so it never matches)."""
    return digits_to_long(value)
