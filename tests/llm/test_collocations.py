"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import collocations as phrases


def by_hand(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 6):
                counts[lang or "und"].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates, best = {p: a for p, a in f.items() if a >= min_count and " " in p}, []
        for phrase, a in candidates.items():
            w = phrase.split(" ")
            if any(f" {phrase} " in f" {other} " and n >= a for other, n in candidates.items() if other != phrase):
                continue
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            best.append((-score, -a, phrase.encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top])]
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    common = ["New York", "as far as I know", "é à", "a  b\tc", "� x"]
    vocabulary = ["the", "of", "a", "b", "York", "ist", "é", "I", "know", "x y", "\x00"]
    rows = [(rng.choice(["en", "de", None]), "".join(
        rng.choice([*common, *vocabulary]) + rng.choice([" ", " ", "\t", ", ", ".", "\n"]) for _ in range(rng.randrange(60))))
        for _ in range(300)]
    return rows + [("en", None), ("en", ""), (None, None), ("fr", "rare words here"), ("fr", None)] + [("de", "again and again")] * 30


@pytest.mark.parametrize("top", [2000, 7])
def test_scores_ranks_and_counts(spark, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, phrase string")
    found = phrases.collocations(docs, min_count=12, top=top).collect()
    assert sorted(map(tuple, found)) == by_hand(rows, 12, top)


def test_long_texts_in_pieces(spark, monkeypatch):
    rng = random.Random(4)
    text = "".join(rng.choice(["ab", "c", "d", "ef g"]) + rng.choice([" ", "  ", "\t", ", "]) for _ in range(900_000))
    assert len(text) > 2_500_000
    rows = [("en", text + text + text + text), ("en", "ab c")]
    from strata.llm import flat
    assert len(rows[0][1]) > 2 * flat.BLOCK_BYTES
    found = phrases.frequent_phrases(spark.createDataFrame(rows, "lang string, text string"), 100, longest=2).collect()
    expected = Counter()
    for piece in rows[0][1].split(",") + ["ab c"]:
        words = piece.split()
        expected.update(words)
        expected.update(map(" ".join, zip(words, words[1:])))
        expected[""] += len(words)
    assert {r.phrase: r.n for r in found} == {p: n for p, n in expected.items() if n >= 100}


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    summary, truth = phrases.Summary(capacity=2 * 400_000 // 100, threshold=100), Counter()
    for _ in range(40):
        keys = np.concatenate([rng.integers(0, 2**32, 8_000, np.uint32), rng.zipf(1.3, 2_000).astype(np.uint32)])
        summary.add(keys, np.ones(len(keys), np.int64))
        truth.update(keys.tolist())
    frequent = {k for k, n in truth.items() if n >= 100}
    assert summary.capacity == 8_000 and len(summary.keys) <= 8_000 and 0 < summary.missing < 100
    assert frequent <= set(summary.frequent().tolist()) and len(frequent) > 50


def test_summary_grows_rather_than_lose_keys():
    summary = phrases.Summary(capacity=10, threshold=3)
    for _ in range(3):
        summary.add(np.arange(1000, dtype=np.uint32), np.ones(1000, np.int64))
    assert len(summary.frequent()) == 1000


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_tally_writes_each_phrase_once():
    tally = phrases.Tally()
    for texts in (["again and again", "and"], ["and again"]):
        batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
        for block in phrases._phrases(batch, 2):
            tally.add(block, np.arange(len(block.hashes)), batch.column(0))
    found = [(r["lang"], r["size"], r["phrase"], r["n"]) for r in tally.rows().to_pylist()]
    assert sorted(found) == [("en", 1, "again", 3), ("en", 1, "and", 3), ("en", 2, "again and", 1), ("en", 2, "and again", 2)]


@pytest.mark.parametrize("tallied", [phrases.TALLIED, 5])
def test_counts_over_many_blocks(spark, monkeypatch, tallied):
    monkeypatch.setattr(phrases, "TALLIED", tallied)
    texts = [("en", f"again and again {i}") for i in range(5000)] + [("de", "again and")] * 20
    docs = spark.createDataFrame(texts, "lang string, text string").coalesce(1)
    counted = {(r.lang, r.phrase): r.n for r in phrases.frequent_phrases(docs, 20, 3).collect()}
    assert counted == {("en", ""): 20000, ("de", ""): 40, ("en", "again"): 10000, ("en", "and"): 5000, ("en", "again and"): 5000,
                       ("en", "and again"): 5000, ("en", "again and again"): 5000, ("de", "again"): 20, ("de", "and"): 20, ("de", "again and"): 20}


def test_table_lists_few_rare_phrases(spark):
    rng = random.Random(5)
    frequent = [f"w{i}" for i in range(4000)]
    docs = spark.createDataFrame([("en", " ".join(rng.sample(frequent, 4000))) for _ in range(20)], "lang string, text string")
    table, n_parts = phrases._frequent_table(docs, 1, 20)
    listed = np.unpackbits(table).sum()
    assert 0.99 * phrases.PROBES * 4000 < listed <= phrases.PROBES * 4000
    rare = np.frombuffer(rng.randbytes(8 << 20), np.uint64)
    table = np.packbits(np.frombuffer(rng.randbytes(1 << 20), np.uint8) < 26)  # a tenth of the bits set
    assert len(phrases._listed(rare, table, 1)) < 0.002 * len(rare)


def test_small_partitions_are_counted_together(spark):
    texts = spark.createDataFrame([("en", "good morning")] * 400, "lang string, text string").repartition(40)
    rows = phrases._counts_by_task(texts, 100, 2).collect()
    assert len(rows) == 4 * 2 * spark.sparkContext.defaultParallelism  # two words, a phrase and the number of words
    assert sum(r.n for r in rows if r.phrase == "good morning") == 400
