"""Landing-zone readers: stored schemas, rescued input, late files, JSON."""

import json
import os
import random
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from strata.sources.csv import CsvDialect, all_text, read_csv, stored_schema, stream_csv, with_types
from strata.sources.json import stream_json

from .landing import write_csv


def run_to_memory(df, name):
    q = df.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    q.awaitTermination()
    return df.sparkSession.table(name)


def test_schema_is_discovered_once_and_kept(spark, scratch):
    land = f"{scratch}/land"
    write_csv(land, "a.csv", ["id", "code"], [("1", "012023")])
    first = stored_schema(spark, land, f"{scratch}/schema")
    write_csv(land, "b.csv", ["id", "code", "extra"], [("2", "022023", "x")])
    again = stored_schema(spark, land, f"{scratch}/schema")
    assert first == again and [f.name for f in again.fields] == ["id", "code"]


def test_inference_widens_integers_and_keeps_hinted_text(spark, scratch):
    land = f"{scratch}/land"
    write_csv(land, "a.csv", ["n", "sales"], [("1", "2"), ("3", "4.5")])
    df = read_csv(spark, land, hints={"sales": StringType()})
    assert df.dtypes == [("n", "bigint"), ("sales", "string"), ("_rescued_data", "string")]
    assert sorted(r["sales"] for r in df.collect()) == ["2", "4.5"]


def test_misfits_and_unknown_columns_are_rescued(spark, scratch):
    land = f"{scratch}/land"
    write_csv(land, "a.csv", ["id", "price"], [("1", "5"), ("A-2", "6"), (None, None)])
    write_csv(land, "b.csv", ["note", "price", "id"], [("new", "2.5", "3"), (None, "x", "y")])
    schema = StructType.fromDDL("id bigint, price double")
    rows = run_to_memory(with_types(stream_csv(spark, land, schema), schema), "rescued_case").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        (1, 5.0, None), (None, 6.0, '{"id":"A-2"}'), (None, None, None), (3, 2.5, '{"note":"new"}'),
        (None, None, '{"id":"y","price":"x"}')], key=str)


def test_files_older_than_the_newest_are_taken(spark, scratch):
    land = f"{scratch}/land"
    schema = StructType.fromDDL("id string")
    copy = lambda: stream_csv(spark, land, schema).select("id").writeStream.option(
        "checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start(f"{scratch}/out").awaitTermination()
    write_csv(land, "new.csv", ["id"], [("1",)])
    copy()
    write_csv(land, "late.csv", ["id"], [("2",)])
    ten_days_ago = time.time() - 10 * 86400
    os.utime(f"{land}/late.csv", (ten_days_ago, ten_days_ago))
    copy()
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/out").collect()) == ["1", "2"]


def test_json_stream_keeps_text(spark, scratch):
    land = f"{scratch}/json"
    os.makedirs(land)
    with open(f"{land}/a.json", "w") as fh:
        fh.write(json.dumps({"order_number": 1, "sales": "12.5", "unit_price": 2}) + "\n")
        fh.write(json.dumps({"order_number": "A-3", "sales": "", "unit_price": 2.5}) + "\n")
    schema = StructType.fromDDL("order_number bigint, sales string, unit_price double")
    rows = run_to_memory(with_types(stream_json(spark, land, all_text(schema)), schema), "json_case").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, "12.5", 2.0, None), (None, "", 2.5, '{"order_number":"A-3"}')]


def test_columns_bind_by_name_and_line_breaks_stay(spark, scratch):
    land = f"{scratch}/land"
    write_csv(land, "a.csv", ["id", "code"], [("1", "x"), ("2", "two\r\nlines")])
    write_csv(land, "b.csv", ["code", "id", "extra"], [("z", "3", "e")])
    rows = {r["id"]: (r["code"], r["extra"]) for r in read_csv(spark, land, infer=False).collect()}
    assert rows == {"1": ("x", None), "2": ("two\r\nlines", None), "3": ("z", "e")}


def test_files_above_the_limit_of_whole_files_are_read(spark, scratch):
    land = f"{scratch}/land"
    rows = [(str(i), f"{i}\r\n" * (i % 50), "a,\"b\"\r" if i % 3 else None) for i in range(30_000)]
    write_csv(land, "large file 100%.csv", ["id", "code", "last"], rows)
    write_csv(land, "one.csv", ["id"], [("x",), ('"y"',)])
    schema = all_text(StructType.fromDDL("id string, code string, last string"))
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, 1 << 20)
    try:
        batch = read_csv(spark, land, schema=schema).drop("_rescued_data").collect()
        stream = run_to_memory(stream_csv(spark, land, schema), "large_case").collect()
    finally:
        spark.conf.unset(limit)
    wanted = {*rows, ("x", None, None), ('"y"', None, None)}
    assert len(batch) == len(stream) == len(wanted)
    assert set(map(tuple, batch)) == {tuple(r)[:3] for r in stream} == wanted
    assert {r["_source_file"] for r in stream} == {"large file 100%.csv", "one.csv"}


def test_windows_line_ends_and_blank_lines(spark, scratch):
    land = f"{scratch}/land"
    write_csv(land, "a.csv", ["id", "code"], [])
    with open(f"{land}/b.csv", "wb") as fh:
        fh.write(b'id,code\r\n1,"x\r\ny\r"\r\n\r\n2,\r\n\\N,z\r\n')
    with open(f"{land}/c.csv", "wb") as fh:
        fh.write(b'id\r\n3\r\n')
    rows = read_csv(spark, land, schema=all_text(StructType.fromDDL("id string, code string"))).collect()
    assert {r["id"]: r["code"] for r in rows} == {"1": "x\r\ny\r", "2": "", None: "z", "3": None}


DAMAGED = ["D1,short", "D2,b,c,d,e", 'D3,"open,c']  # made up: too few fields, too many, a quote never closed


def test_damaged_lines_cost_only_themselves(spark, scratch):
    land, rng = f"{scratch}/land", random.Random(1)
    values = ["x", "", None, "a,b", 'say "so"', "two\nlines", "1\n2,3\n\n4", '\n"x",', "é", "a\r\nb"]
    quoted = lambda v: "\\N" if v is None else '"' + v.replace('"', '""') + '"'
    write_csv(land, "0.csv", ["id", "code", "last"], [])
    good, lost = [], []
    for number in range(1, 40):
        rows = [(f"{number}-{i}", rng.choice(values), rng.choice(values)) for i in range(rng.choice([0, 1, 5, 40]))]
        lines = [",".join([row[0], quoted(row[1]), quoted(row[2])]) for row in rows]
        for line in DAMAGED:
            lines.insert(rng.randrange(len(lines) + 1), line)
        with open(f"{land}/{number}.csv", "w", newline="") as fh:
            fh.write("\n".join(["id,code,last", *lines]) + rng.choice(["", "\n"]))
        good += [(*row, None, f"{number}.csv") for row in rows]
        lost += [(None, None, None, line, f"{number}.csv") for line in DAMAGED]
    schema = all_text(StructType.fromDDL("id string, code string, last string"))
    order = lambda rows: sorted(map(tuple, rows), key=str)
    small = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(small)
    for size in (before, "7"):
        spark.conf.set(small, size)
        try:
            found = run_to_memory(stream_csv(spark, land, schema), f"damaged_{size}").collect()
        finally:
            spark.conf.set(small, before)
        assert order(found) == order(good + lost)
    typed = read_csv(spark, land, schema=StructType.fromDDL("id string, code int, last string"))
    assert typed.where("id is null and code is null").where(F.col("_rescued_data").isin(DAMAGED)).count() == len(lost)


def test_own_escape_character_and_repeated_names(spark, scratch):
    land = f"{scratch}/land"
    write_csv(land, "a.csv", ["id"], [])
    with open(f"{land}/b.csv", "w") as fh:
        fh.write('id,code,code\n1,"x\\"y\\\\",z\n')
    rows = read_csv(spark, land, schema=all_text(StructType.fromDDL("id string, code string")), dialect=CsvDialect(escape="\\")).collect()
    assert [tuple(r) for r in rows] == [("1", 'x"y\\', '{"code (2)":"z"}')]


@pytest.mark.parametrize("read", [
    lambda session, zone: stored_schema(session, zone, f"{zone}-schema"),
    lambda session, zone: read_csv(session, zone).count(),
])
def test_landing_folders_are_listed_in_few_tasks(spark, scratch, read):
    session = spark.newSession()  # with Spark's own settings
    for i in range(40):
        os.makedirs(f"{scratch}/day-{i}")
        with open(f"{scratch}/day-{i}/orders.csv", "w") as f:
            f.write(f"a,b\n{i},x\n")
    context = spark.sparkContext
    context.setJobGroup(scratch, "reads a landing zone")
    try:
        read(session, scratch)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [s for job in status.getJobIdsForGroup(scratch) for s in status.getJobInfo(job).stageIds]
    assert stages and max(status.getStageInfo(s).numTasks for s in stages if status.getStageInfo(s)) <= 2 * context.defaultParallelism
