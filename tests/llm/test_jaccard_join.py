"""Similar documents against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from strata.llm import jaccard_join as join


def shingles(text, size):
    words = re.findall("[^\t-\r ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1))))


def components(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    lowest = {}
    for i, (name, _) in enumerate(rows):
        lowest[find(i)] = min((x for x in (lowest.get(find(i)), name) if x is not None), default=None)
    return sorted((str(n), len(s), str(lowest[find(i)])) for i, ((n, _), s) in enumerate(zip(rows, sets)))


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = rng.choice("abcdefgh") * 3
    return words


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_components_match_a_comparison_of_all_pairs(documents, size, percent):
    rng = random.Random(size)
    texts = [None, "", " \n", "One", "one", "one two", "ONE  two", "one two three", "é É", "\x0b x\x0cy"]
    for length in (6, 9, 14, 30, 60, 150):
        for _ in range(6):
            base = ["".join(rng.choices("abcdefg", k=rng.randrange(1, 5))) for _ in range(length)]
            texts += [" ".join(edited(rng, base, rng.randrange(1 + length // 12))) for _ in range(7)]
            # A chain of small steps, whose ends are far apart.
            for _ in range(5):
                base = edited(rng, base, 1)
                texts.append(" ".join(base) + rng.choice(["", " more"]))
    rows = [*enumerate(texts), (None, "one"), (None, "alone here"), (3, "One"), (3, "One")]
    rng.shuffle(rows)
    found = join.similar_documents(documents(rows), size, percent)
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found.collect()) == components(rows, size, percent)


def test_similar_sets_always_share_a_file():
    rng = np.random.default_rng(3)
    for _ in range(3000):
        common, a, b = (int(x) for x in (rng.integers(1, 120), rng.integers(0, 12), rng.integers(0, 12)))
        if 100 * common < 85 * (common + a + b):
            continue
        hashes = rng.integers(0, 2**64, common + a + b, np.uint64)
        one, other = np.unique(hashes[:common + a]), np.unique(np.concatenate([hashes[:common], hashes[common + a:]]))
        files = [join._files(s, join.SpanHasher(s), 85) for s in (one, other)]
        assert np.intersect1d(*files).size


def test_a_text_in_pieces_has_the_same_shingles(documents):
    rng = random.Random(8)
    long = " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(1_300_000))
    huge_words = " ".join(c * 4_000_000 for c in "abc")
    found = join.similar_documents(documents([(5, long), (2, long + " end"), (3, "short"), (7, huge_words)]), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        5: (len(shingles(long, 4)), 2), 2: (len(shingles(long + " end", 4)), 2), 3: (1, 3), 7: (1, 7)}


def test_empty_table(documents):
    assert join.similar_documents(documents([])).collect() == []
