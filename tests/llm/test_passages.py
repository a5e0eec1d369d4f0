"""Operators that compare texts with each other, against brute force."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from strata.llm import decontaminate, line_dedup, simhash, substring_dedup
from strata.llm.components import connected_components
from strata.llm.fm_index import FmIndex

SPACED = r"[^\x20\x09-\x0D]+"
ODD_TEXTS = [None, "", " \n\t", "word", "É é E e", "a\x00b ﬁ 😀", "x" * 50_000, "again " * 3000]


def invented(seed, n=120):
    """Made-up texts from a small vocabulary, some sharing passages, copies and lines."""
    rng = random.Random(seed)
    words = ["Ab", "ba", "cé", "d1", "ee", "f,", "GG", "h-i", "jj", "kk\n", "l", "\tm", "nn.", "é"]
    make = lambda k: " ".join(rng.choice(words) for _ in range(k))
    passages = [make(30) for _ in range(5)]
    texts = [make(rng.randrange(60)) + "\n" + (rng.choice(passages) + "\n" if rng.random() < 0.6 else "") + make(rng.randrange(40))
             for _ in range(n)]
    return texts + texts[:10] + ODD_TEXTS + ODD_TEXTS[:5]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_decontamination_matches_brute_force(spark, documents, monkeypatch):
    texts = invented(1)
    rng = random.Random(5)
    cut = lambda t: " ".join((t or "").split()[3:3 + rng.randrange(25)])
    items = [(i % 20, cut(rng.choice(texts))) for i in range(30)] + [(None, "again again again"), (3, None), (4, " ,")]
    table = spark.createDataFrame(items, "item_id long, text string")
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item, text in items:
        words = re.findall(word, lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add("" if item is None else str(item))
    wanted = {}
    for number, text in enumerate(texts):
        words, hit, names = re.findall(word, lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names |= windows[tuple(words[i:i + size])]
        wanted[number] = (len(words), sorted(hit), sorted(names))
    for block_bytes in (1 << 24, 400):  # the benchmark in one block, and in several
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
        found = decontaminate.find_benchmark_passages(documents(enumerate(texts)), table)
        got = {r.doc_id: (r.n_words, [w for a, b in zip(r.hits[::2], r.hits[1::2]) for w in range(a, b)], r.item_ids)
               for r in found.collect()}
        assert got == wanted


@pytest.mark.parametrize("min_documents", [2, 10])
def test_line_dedup_matches_brute_force(documents, min_documents):
    texts = invented(2)
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    spread = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    rows = line_dedup.drop_common_lines(documents(enumerate(texts)), min_documents).collect()
    assert len(rows) == len(texts)
    for row in rows:
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [x for x in lines if spread[key(x)] < min_documents]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_line_dedup_counts_repeated_rows_once(documents):
    rows = line_dedup.drop_common_lines(documents([(1, "a\nb"), (1, "a\nb"), (None, "a"), (None, None)]), 3).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, ""), (0, "a"), (1, "a\nb"), (1, "a\nb")]


@pytest.mark.parametrize("window, shard_bytes", [(13, 1 << 20), (14, 500), (35, 2000)])
def test_repeated_passages_match_brute_force(documents, monkeypatch, window, shard_bytes):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard_bytes)
    texts = invented(3)
    split = [re.findall(SPACED, t or "") for t in texts]
    spread = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    rows = substring_dedup.remove_repeated_passages(documents(enumerate(texts)), window).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, gone = split[row.doc_id], set()
        for i in range(len(words) - window + 1):
            if spread[tuple(words[i:i + window])] > 1:
                gone |= set(range(i, i + window))
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_phrase_in_every_text_is_dealt_out_by_its_surroundings(documents, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 5000)
    phrase = " ".join(f"p{i}" for i in range(20))
    # Made-up texts: all hold the phrase between words of their own, two agree around it.
    texts = [" ".join([*(f"a{n}x{i}" for i in range(30)), phrase, *(f"b{n}x{i}" for i in range(30))]) for n in range(200)]
    texts.append("other start " + texts[7].split(" ", 15)[15])
    docs = documents(enumerate(texts)).selectExpr("doc_id", "xxhash64(text) text_hash", "text __text")
    stretches, contents = substring_dedup._comparable_stretches(docs, 35)
    held = contents.groupBy("anchor").agg({"bytes": "sum", "*": "count"}).collect()
    assert held and all(r["sum(bytes)"] <= 5000 or r["count(1)"] == 1 for r in held)
    removed = {r.doc_id: r.n_removed for r in substring_dedup.remove_repeated_passages(documents(enumerate(texts))).collect()}
    assert removed == dict.fromkeys(range(200), 0) | {7: 65, 200: 65}


def test_index_finds_repeated_patterns():
    rng = np.random.default_rng(0)
    symbols = rng.integers(0, 4, 3000)
    text = symbols.tolist()
    ends = np.array([i for i in range(7, 3000) if 0 not in text[i - 7:i]])
    spread = Counter(tuple(text[i - 7:i]) for i in ends)
    assert FmIndex(symbols, 14).repeated(symbols, ends, 7).tolist() == [spread[tuple(text[i - 7:i])] > 1 for i in ends]


def test_near_duplicates_match_brute_force(documents):
    texts = invented(4)
    texts += [texts[0] + f" end{i}" for i in range(40)]  # a family of near copies

    def fingerprint(text):
        words = re.findall(SPACED, lower(text))
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in range(len(texts)):
        lowest = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
        if lowest == component:
            break
        component = lowest
    rows = simhash.near_duplicates(documents(enumerate(texts))).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{p:016x}", component[i]) for i, p in enumerate(prints)}
    kept = simhash.first_of_each(documents(enumerate(texts))).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(component))


def test_first_of_each_keeps_one_of_repeated_and_nameless_rows(documents):
    a, b = "one two three four five six", "seven eight nine ten eleven twelve"
    kept = simhash.first_of_each(documents([(1, a), (1, a), (None, a), (None, b), (None, b)])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, b), (1, a)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 200 + i) for i in range(30)] + [(7, 7), (301, 300), (300, 301)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == (
        {i: 0 for i in range(1, 51)} | {200 + i: 100 for i in range(30)} | {301: 300})


def test_empty_tables(spark, documents):
    none = documents([(1, "x")]).filter("false")
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert decontaminate.find_benchmark_passages(none, items).count() == 0
    assert [r.hits for r in decontaminate.find_benchmark_passages(documents([(1, "x")]), items.filter("false")).collect()] == [[]]
    assert line_dedup.drop_common_lines(none).count() == 0
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.first_of_each(none).count() == 0
