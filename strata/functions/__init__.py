"""Column expressions shared by the jobs: lenient casts, UTC date handling,
strict compact-date parsing and path helpers. All are built-in Spark
expressions, so they run inside generated code and need no Python workers."""

from strata.functions.casts import (digits_to_long, integer_key, lenient_int, plain_digits_to_long,
                                    truncated_integer_text)
from strata.functions.dates import (days_between, epoch_to_day, epoch_to_month, epoch_to_text,
                                    parse_mmyyyy, parse_yyyymmdd)
from strata.functions.text import (PART_FILE_PATTERN, clean_code, is_part_file, last_segment,
                                   matches_whole, pad_left)

__all__ = [
    "digits_to_long", "integer_key", "lenient_int", "plain_digits_to_long", "truncated_integer_text",
    "days_between", "epoch_to_day", "epoch_to_month", "epoch_to_text", "parse_mmyyyy", "parse_yyyymmdd",
    "PART_FILE_PATTERN", "clean_code", "is_part_file", "last_segment", "matches_whole", "pad_left",
]
