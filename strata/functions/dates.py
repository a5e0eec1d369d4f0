"""Date and time conversions that do not depend on the session time zone.

Epoch seconds are split into a day number and a second of day with integer
arithmetic, so the result is the UTC calendar value whatever zone the session
uses. Compact date texts are checked against a strict pattern before parsing,
so only exact digit strings naming a real day become dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Day numbers (days since 1970-01-01) of 0001-01-01 and 9999-12-31; instants
# outside that range have no four-digit-year text and become NULL.
FIRST_DAY = -719162
LAST_DAY = 2932896
MILLISECONDS_FROM = 100_000_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_day(seconds: Column) -> Column:
    return F.floor(seconds / F.lit(SECONDS_PER_DAY))


def epoch_to_day(seconds: Column | str) -> Column:
    """The UTC calendar day of epoch seconds; NULL stays NULL and instants past
    year 9999 (such as milliseconds landed by mistake) give NULL."""
    s = _col(seconds).try_cast("bigint")
    day = _epoch_day(s)
    return F.when(day.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(day.cast("int")))


def epoch_to_month(epoch: Column | str) -> Column:
    """First day of the UTC month of epoch seconds, or of milliseconds landed by
    mistake: values from 100,000,000,000 on, which are past year 5000 as seconds."""
    e = _col(epoch).try_cast("bigint")
    return F.trunc(epoch_to_day(F.when(e >= MILLISECONDS_FROM, F.floor(e / 1000)).otherwise(e)), "month")


def epoch_to_text(seconds: Column | str) -> Column:
    """Epoch seconds as UTC text ``yyyy-MM-dd HH:mm:ss``; NULL past year 9999."""
    s = _col(seconds).try_cast("bigint")
    day = _epoch_day(s)
    second_of_day = s - day * F.lit(SECONDS_PER_DAY)
    local = F.date_from_unix_date(day.cast("int")).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), second_of_day.cast("decimal(18,6)"))
    return F.when(day.between(FIRST_DAY, LAST_DAY), F.date_format(local, "yyyy-MM-dd HH:mm:ss"))


def parse_yyyymmdd(text: Column | str) -> Column:
    """Exactly eight ASCII digits ``yyyyMMdd`` naming a real day, else NULL.

    ``'20230230'``, ``'00000000'``, ``' 20230926'`` and ``''`` give NULL.
    """
    t = _col(text)
    ok = t.rlike(r"^[0-9]{8}\z") & (F.substring(t, 1, 4) != "0000")
    return F.when(ok, F.try_to_date(t, "yyyyMMdd"))


def parse_mmyyyy(text: Column | str) -> Column:
    """Exactly six ASCII digits ``MMyyyy`` (month 01-12) as the first day of
    that month, else NULL: ``'092023'`` gives 2023-09-01, ``'92023'`` NULL."""
    t = _col(text)
    ok = t.rlike(r"^(0[1-9]|1[0-2])[0-9]{4}\z") & (F.substring(t, 3, 4) != "0000")
    compact = F.concat(F.substring(t, 3, 4), F.substring(t, 1, 2), F.lit("01"))
    return F.when(ok, F.try_to_date(compact, "yyyyMMdd"))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``; negative when out of order."""
    return F.datediff(_col(later), _col(earlier))
