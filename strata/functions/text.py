"""Text helpers for file paths and exact-text comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A data file written by a Spark job: last path segment 'part-*.parquet'.
PART_FILE_PATTERN = r".*[/]part-[^/]*[.]parquet"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


FULL_WIDTH = "".join(chr(first + i) for first in (0xFF21, 0xFF41) for i in range(26))
PLAIN_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def clean_code(text: Column | str) -> Column:
    """A short code in one spelling: plain letters for full-width ones, no blanks
    around it, upper case. Empty text becomes NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.nullif(F.upper(F.trim(F.translate(t, FULL_WIDTH, PLAIN_LETTERS))), F.lit(""))


def last_segment(path: Column | str, sep: str = "/") -> Column:
    """The text after the last separator; text without one is kept whole."""
    return F.split_part(_col(path), F.lit(sep), F.lit(-1))


def matches_whole(text: Column | str, pattern: str) -> Column:
    """True when the whole text matches the regular expression."""
    return _col(text).rlike(rf"^(?:{pattern})\z")


def is_part_file(path: Column | str) -> Column:
    return matches_whole(path, PART_FILE_PATTERN)


def pad_left(text: Column | str, width: int, fill: str = "0") -> Column:
    """Left-pad text to ``width`` characters; longer text is kept whole."""
    t = _col(text)
    return F.when(F.length(t) >= width, t).otherwise(F.lpad(t, width, fill))
