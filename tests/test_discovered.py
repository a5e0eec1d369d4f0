"""Landing zones that find their own column types."""

import json
import os
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from strata.sources.discovered import DiscoveredTable, type_marks, type_of

from .compare import assert_same_rows
from .landing import write_csv


def write(fmt, landing, name, header, rows):
    if fmt == "csv":
        return write_csv(landing, name, header, rows)
    os.makedirs(landing, exist_ok=True)
    with open(f"{landing}/{name}", "w") as fh:
        fh.writelines(json.dumps({k: v for k, v in zip(header, row) if v is not None}) + "\n" for row in rows)


@pytest.mark.parametrize(("values", "expected"), [
    (["1", "-20", None, "9223372036854775807"], "long"), (["1", "2.5", "1.0E-5"], "double"), ([None], "long"),
    (["9007199254740993", "2.5"], "string"), (["012"], "string"), ([" 1"], "string"), (["1", ""], "string"),
    (["NaN"], "string"), (["1\n"], "string"), (["-0"], "double"), (["9223372036854775808"], "string"), (["1d"], "string")])
def test_narrowest_type_that_keeps_every_value(spark, values, expected):
    marks = spark.createDataFrame([(v,) for v in values], "v string").select(type_marks(F.col("v")))
    total = 0
    for row in marks.collect():
        total |= row[0]
    assert type_of(total) == expected


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_types_widen_whatever_lands_first(spark, scratch, fmt):
    files = {"a": (["id", "price"], [("1", "12"), ("2", None)]), "b": (["price", "id"], [("2.5", "3")]),
             "c": (["id", "price", "note"], [("C-4", "7", "new")])}
    for number, order in enumerate(list(permutations(files))[::3]):
        table, landing = DiscoveredTable(f"{scratch}/{number}"), f"{scratch}/land{number}"
        for name in order:
            write(fmt, landing, f"{name}.{fmt}", *files[name])
            table.ingest(spark, landing, fmt)
        for _ in range(2):
            found = table.read(spark)
            assert dict(found.dtypes)["price"] == "double" and dict(found.dtypes)["id"] == "string"
            assert_same_rows(found.select("id", "price", "note").collect(), [
                ("1", 12.0, None), ("2", None, None), ("3", 2.5, None), ("C-4", 7.0, "new")])
            table.ingest(spark, landing, fmt)  # nothing new


def test_whole_numbers_stay_whole_until_a_fraction_lands(spark, scratch):
    table = DiscoveredTable(f"{scratch}/t")
    write_csv(f"{scratch}/land", "a.csv", ["price"], [("12",)])
    table.ingest(spark, f"{scratch}/land")
    assert table.read(spark).dtypes == [("price", "bigint")]
