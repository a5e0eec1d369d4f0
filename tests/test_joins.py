"""The lookup join gives the same rows on every path: broadcast, salted shuffle
with a hot key, and a plain join used as the brute-force check."""

import pytest
from pyspark.sql import functions as F

from strata.operators.joins import anti_lookup, fits_broadcast, lookup_join

from .compare import assert_same_rows


@pytest.fixture
def facts(spark):
    # one hot key holding most rows, repeated rows, NULL keys and unknown keys
    rows = [(1, i % 7, "a") for i in range(300)] + [(2, 1, "b"), (2, 1, "b"), (3, 2, "c"),
                                                      (None, 3, "d"), (9, 4, "e")]
    return spark.createDataFrame(rows, "k int, v int, tag string")


@pytest.fixture
def dim(spark):
    rows = [(" 1", "one"), ("0001", "one again"), ("2", "two"), ("x", "junk"), (None, "nothing")]
    return spark.createDataFrame(rows, "dk string, name string")


def key(dim):
    return F.trim(dim["dk"]).try_cast("bigint")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_and_salted_paths_agree(spark, facts, dim, how):
    plain = facts.join(dim, facts["k"] == key(dim), how).select("k", "v", "tag", "name")
    broadcast = lookup_join(facts, dim, F.col("k"), key(dim), how).select("k", "v", "tag", "name")
    salted = lookup_join(facts, dim, F.col("k"), key(dim), how, max_broadcast_bytes=1,
                         hot_key_rows=50, salt_buckets=8).select("k", "v", "tag", "name")
    expected = plain.collect()
    assert_same_rows(broadcast.collect(), expected)
    assert_same_rows(salted.collect(), expected)


def test_salted_join_spreads_hot_and_null_keys(spark, facts, dim):
    nulls = spark.createDataFrame([(None, i, "n") for i in range(300)], facts.schema)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        salted = lookup_join(facts.union(nulls), dim, F.col("k"), key(dim), "left", max_broadcast_bytes=1,
                             hot_key_rows=50, salt_buckets=8)
        spread = salted.select("k", F.spark_partition_id().alias("part")).distinct().groupBy("k").agg(
            F.count("*").alias("n")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    spread = {r["k"]: r["n"] for r in spread}
    assert spread[1] > 1 and spread[None] > 1 and spread[2] == 1


def test_dimension_of_a_stream_is_broadcast_only_if_measured_small(spark, facts, dim, scratch, capsys):
    facts.write.parquet(f"{scratch}/facts")
    stream = spark.readStream.schema(facts.schema).parquet(f"{scratch}/facts")
    joined = lookup_join(stream, dim, F.col("k"), key(dim), "left", max_broadcast_bytes=1)
    query = (joined.select("k", "v", "tag", "name").writeStream.format("memory").queryName("joined_stream")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    expected = facts.join(dim, facts["k"] == key(dim), "left").select("k", "v", "tag", "name")
    assert_same_rows(spark.table("joined_stream").collect(), expected.collect())


def test_anti_lookup(spark, facts, dim):
    got = anti_lookup(facts, dim, F.col("k"), key(dim)).select("k", "v", "tag").collect()
    assert sorted(r["k"] if r["k"] is not None else -1 for r in got) == [-1, 3, 9]


def test_size_of_long_texts_is_measured(spark):
    assert not fits_broadcast(spark.createDataFrame([("x" * 1000,)] * 10, "t string"), 9000)
    assert fits_broadcast(spark.createDataFrame([("x",)] * 10, "t string"), 9000)
