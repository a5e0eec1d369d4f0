"""The corpus pipeline on a few documents made up for the test, odd ones included."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long, kept string, epoch string, hits string"


def prose(seed, words=80):
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(words))


@pytest.fixture
def stored(spark, scratch):
    """Store the tables that the pipeline reads and return their folder."""
    def store(texts, items=()):
        rows = [(i, t, "en", None, None if t is None else len(t), 1, "own", None, "own") for i, t in texts]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch
    return store


def test_each_stage_decides_what_the_next_one_gets(spark, stored):
    leaked, shared = prose("item", 14), "Subscribe to our letter"
    texts = [(i, f"{prose(i)}\n{shared}\n{prose(-i)}") for i in range(1, 15)]
    texts += [(20, texts[0][1].upper()), (21, texts[4][1]), (22, f"{prose(22)} {leaked} {prose(23)}"),
              (30, None), (31, ""), (32, "too short"), (33, "again and " * 90), (14, texts[-1][1])]
    found = pipeline.run(spark, stored(texts, [leaked, None, ""])).collect()
    assert {r.doc_id for r in found} == set(range(1, 15))
    assert all(shared not in r.text for r in found)
    assert {r.doc_id: r.text for r in found}[3] == f"{prose(3)}\n{prose(-3)}"
    assert {(r.n_words, r.kept, r.hits) for r in found} == {(1, "own", "own")}


def test_stages_keep_columns_and_accept_empty_tables(spark, stored):
    folder = stored([])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns and found.count() == 0
    assert pipeline.run(spark, folder).count() == 0


def test_odd_texts_pass_the_stages_behind_the_first(spark, stored):
    """NULL, empty and repeated texts have a defined result even where the quality rules don't remove them."""
    folder = stored([(1, None), (2, ""), (3, "one line"), (4, "one line"), (4, "one line"), (5, "x" * 200_000)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert pipeline.without_common_lines(spark, docs, folder).count() == 6
    assert pipeline.without_benchmarks(spark, docs, folder).count() == 6
    assert sorted(r.doc_id for r in pipeline.without_near_duplicates(spark, docs, folder).collect()) == [1, 3, 5]
