"""Operators that look at one text at a time, and the source mixture."""

import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from strata.llm import chat_format, quality_kernel, quality_rules, source_mix, token_counts, toxicity

ODD_TEXTS = [None, "", " ", "\n\n", "▁a▁▁", "a\x00b", "</s> <s>", "😀😀 x ﬁ", "a" * 900 + " b", "the" * 300, "  \n x\n "]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_match_the_library(documents, tokenizers):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choices("aethinr  \n.,▁é😀", k=rng.randrange(200))) for _ in range(500)]
    path = os.path.join(tokenizers, token_counts.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(documents(enumerate(texts)), path).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {
        i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)}


def test_conversations_round_trip(spark, tokenizers):
    # Made-up turns that imitate control strings.
    parts = ["<", "|", "\\", "<|end|>", "<|turn|>", "<|text|>", "<|endoftext|>", "a", " ", "\n", "é😀"]
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "<|end|>", None]), "".join(rng.choices(parts, k=rng.randrange(9))) or None)
            for c in range(200) for t in range(rng.randrange(1, 5))]
    rows += [(None, None, None, None), (0, 0, "user", "twice"), (0, 0, "user", "twice")]
    path = os.path.join(tokenizers, chat_format.TOKENIZER_FILE)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    tokenizer = chat_format.load_tokenizer(open(path, encoding="utf-8").read())
    order = lambda row: tuple((x is not None, x) for x in row)
    told = {}
    for conv, *turn in sorted(rows, key=order):
        told.setdefault(conv, []).append((turn[1] or "", turn[2] or ""))
    for row in chat_format.format_conversations(table, path).collect():
        turns = told.pop(row.conv_id)
        assert chat_format.parse(row.formatted) == turns
        assert chat_format.masked_texts(tokenizer, row.token_ids, row.loss_mask) == [t for r, t in turns if r == "assistant" and t]
    assert not told


def marked_up(rng):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) + "###" for _ in range(80))


def prose(rng, extra=()):
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(80)] + list(extra)
    rng.shuffle(words)
    return " ".join(words)


def test_quality_rules(documents, labels):
    rng = random.Random(3)
    texts = [prose(rng) if i % 3 else marked_up(rng) for i in range(600)] + ODD_TEXTS + ["one two three " * 40, "a b\nc\na b\n\n\na b"]
    docs, known = documents(enumerate(texts)), labels([(i, int(i % 3 > 0), 0) for i in range(0, 400)] + [(None, 1, 0), (5, None, 0)])
    rows = {r.doc_id: r for r in quality_rules.judge_quality(docs, quality_rules.train_ngram_model(docs, known)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in (k, k + 1, k + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert rows[i][len(docs.columns) - 1:len(docs.columns) + 4] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert rows[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert sum(rows[i].kept == (i % 3 > 0) for i in range(400, 600)) >= 195


def test_quality_scores_learn_from_other_folds(documents, labels):
    rng = random.Random(4)
    texts = [prose(rng) if i % 3 else marked_up(rng) for i in range(600)] + ODD_TEXTS
    rows = quality_kernel.kernel_quality(documents(enumerate(texts)), labels([(i, int(i % 3 > 0), 0) for i in range(600)])).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in held) >= 0.97 * len(held) > 50


def test_toxicity_learns_unlisted_words(documents, labels):
    rng = random.Random(5)
    # "Zorbling" stands in for an insult that no list could know.
    texts = [prose(rng, () if i % 3 else ["zorbling", "Zorblinger"]) for i in range(900)] + ODD_TEXTS
    rows = toxicity.toxicity(documents(enumerate(texts)), labels([(i, 1, int(i % 3 == 0)) for i in range(900)])).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 900]
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in held) >= 0.97 * len(held) > 100


def test_grammar_weighs_the_clause():
    t = toxicity
    plain = t.clause_score([t.OTHER, t.ABUSE], [0, 2.0])
    assert t.clause_score([t.TARGET, t.ABUSE], [0, 2.0]) > plain > t.clause_score([t.NEGATION, t.ABUSE], [0, 2.0])
    assert t.clause_score([t.REPORT, t.ABUSE], [0, 2.0]) < plain
    kinds = {w: kind for kind, words in t.WORDS.items() for w in words.split()}
    threat = lambda text: t.clause_score(*zip(*((kinds.get(w, t.OTHER), 3.0 * (kinds.get(w) == t.THREAT)) for w in text.lower().split())))
    for text in ("kill", "he will kill time", "kill some time at last with you"):
        assert threat(text) == 0
    for text in ("I will kill you", "I will hurt you and your family", "ich werde dich töten"):  # made up
        assert threat(text) > 3 > threat(f"never {text.split(maxsplit=2)[2]}")


def test_models_without_labels(documents, labels):
    docs, none = documents([(1, "a b c"), (2, None)]), labels([(1, 1, 1)]).filter("false")
    assert {r.score for r in quality_kernel.kernel_quality(docs, none).collect()} == {0}
    assert all(r.score < 0.01 for r in toxicity.toxicity(docs, none).collect())
    model = quality_rules.train_ngram_model(docs, none)
    assert all(r.quality > 0.99 for r in quality_rules.judge_quality(docs, model).collect())
    empty = docs.filter("false")
    assert quality_kernel.kernel_quality(empty, none).count() == toxicity.toxicity(empty, none).count() == 0
    assert quality_rules.judge_quality(empty, model).count() == 0


def test_mixture_is_even_within_the_repetition_limit(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK_TOKENS", 300)
    rng = random.Random(6)
    sizes = {"big": 900, "mid": 90, None: 30}
    docs = spark.createDataFrame([(s, f"{s} {i} " + "w " * rng.randrange(9), i) for s, n in sizes.items() for i in range(n)],
                                 "source string, text string, doc_id long")
    tokens = {r.source: r.t for r in docs.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " ")) + 1).alias("t")).collect()}
    mixed = source_mix.mix_sources(docs, max_repeats=2.5).collect()
    got = Counter()
    for row in mixed:
        got[row.source] += row.n_tokens
    assert abs(sum(got.values()) - sum(tokens.values())) < 40
    assert got[None] / tokens[None] == pytest.approx(2.5, abs=0.15)
    assert got["big"] < tokens["big"] and got["mid"] > tokens["mid"]
    uses = Counter((r.source, r.doc_id) for r in mixed)
    assert max(uses.values()) == 3 and len({k for k in uses if k[0] is None}) == 30
    assert len({(r.block_order, r.document_order) for r in mixed}) == len(mixed)


def test_mixture_follows_entropy_and_budget(documents):
    docs = documents([(i, "w " * 9) for i in range(200)] + [(1, None), (3, "")])
    assert source_mix.mix_sources(docs, budget=500).count() == pytest.approx(50, abs=3)
    with pytest.raises(ValueError, match="entropy"):  # two equal sources cannot get less even
        source_mix.mix_sources(docs, target_entropy=0.0)
    assert source_mix.mix_sources(docs.filter("false")).count() == 0
    with pytest.raises(ValueError):
        source_mix.mix_sources(docs, budget=10**6)


@pytest.mark.parametrize("target", [0.1, 0.325, 0.6])
def test_mixture_reaches_its_entropy(spark, target):
    docs = spark.createDataFrame([("big" if i % 10 else "small", "w " * 4, i) for i in range(3000)], "source string, text string, doc_id long")
    got = Counter()
    for row in source_mix.mix_sources(docs, target_entropy=target).collect():
        got[row.source] += row.n_tokens
    total = sum(got.values())
    assert -sum(n / total * math.log(n / total) for n in got.values()) == pytest.approx(target, abs=0.01)
