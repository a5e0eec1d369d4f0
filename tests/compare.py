"""Multiset comparison of result rows, tolerant to float summation order."""

import datetime
import decimal
import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return str(v)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(got_rows, expected_rows):
    got, exp = bag(got_rows), bag(expected_rows)
    assert got == exp, (f"got {sum(got.values())} rows, expected {sum(exp.values())}; "
                        f"only got {list((got - exp).items())[:3]}; "
                        f"only expected {list((exp - got).items())[:3]}")
