import datetime

import pytest
from pyspark.sql import functions as F

from strata.functions import (digits_to_long, epoch_to_day, epoch_to_text, is_part_file,
                              last_segment, lenient_int, parse_mmyyyy, parse_yyyymmdd)


def column_values(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_lenient_int_truncates_toward_zero(spark):
    values = ["12.7", "-12.7", ".5", "5.", " 12 ", "1e3", "abc", "30000000000", "", None,
              "+3", "-0.5", ".", "-", "2147483647", "2147483648", "-2147483648.9"]
    expected = [12, -12, 0, 5, 12, None, None, None, None, None, 3, 0, None, None,
                2147483647, None, -2147483648]
    assert column_values(spark, values, lenient_int) == expected


def test_epoch_conversions_ignore_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        values = [1695690000, -1, 0, None, 1695690000000, 9223372036854775807]
        assert column_values(spark, values, epoch_to_text, "v bigint") == [
            "2023-09-26 01:00:00", "1969-12-31 23:59:59", "1970-01-01 00:00:00", None, None, None]
        assert column_values(spark, values, epoch_to_day, "v bigint") == [
            datetime.date(2023, 9, 26), datetime.date(1969, 12, 31), datetime.date(1970, 1, 1),
            None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("text,expected", [
    ("20230926", datetime.date(2023, 9, 26)), ("20240229", datetime.date(2024, 2, 29)),
    ("20230230", None), ("00000000", None), ("202309261", None), (" 20230926", None),
    ("", None), ("0", None), (None, None), ("00000101", None), ("2023092a", None)])
def test_parse_yyyymmdd(spark, text, expected):
    assert column_values(spark, [text], parse_yyyymmdd) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("092023", datetime.date(2023, 9, 1)), ("012024", datetime.date(2024, 1, 1)),
    ("92023", None), ("132023", None), ("", None), (" 092023", None), (None, None),
    ("000000", None), ("002023", None)])
def test_parse_mmyyyy(spark, text, expected):
    assert column_values(spark, [text], parse_mmyyyy) == [expected]


def test_digits_to_long(spark):
    values = ["02134", "02134-1234", "02134 ", "", None, "99999999999999999999", "-7", "1.5"]
    assert column_values(spark, values, digits_to_long) == [2134, None, 2134, None, None, None,
                                                              -7, None]


def test_path_helpers(spark):
    values = ["a/b/c", "abc", None, "s3a://x/y/part-0001.snappy.parquet",
              "s3a://x/_staging/compact-1.snappy.parquet", "s3a://x/part-1.parquet/z.csv"]
    assert column_values(spark, values, last_segment) == [
        "c", "abc", None, "part-0001.snappy.parquet", "compact-1.snappy.parquet", "z.csv"]
    assert column_values(spark, values, is_part_file) == [False, False, None, True, False, False]
