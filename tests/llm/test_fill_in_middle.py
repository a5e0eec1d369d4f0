"""Rearranged texts against a plain loop over the units of each text."""

import hashlib
import random
import re

import numpy as np

from strata.llm.fill_in_middle import BLOCK_BYTES, CutFinder, fill_in_middle, restore
from pyspark.sql import functions as F


def by_hand(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return text, "plain", len(units), None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    moved, form = (f"<S>{s}<P>{p}<M>{m}", "spm") if h[3] % 100 < 20 else (f"<P>{p}<S>{s}<M>{m}", "psm")
    return moved, form, len(units), len(p), len(m)


def test_texts_are_cut_and_restored(documents):
    rng = random.Random(5)
    odd = [None, "", "a", " ", "\n", "é", "<P>", "x <M> y", "<", "<S", "S>", "a\x00b", "😀" * 9, "word" * 20_000, "é, " * 50_000]
    texts = odd + ["".join(rng.choices(["ab", "c", " ", "<", ">", "P", "S>", "é", "😀", "\r\n"], k=rng.randrange(60))) for _ in range(600)]
    rows = [*enumerate(texts), (None, "no id"), (3, " "), (3, " ")]
    moved = fill_in_middle(documents(rows).withColumn("form", F.lit(1)))
    assert {"lang", "source", "n_words", "epoch"} < set(moved.columns)
    found = moved.withColumn("restored", restore(F.col("text"), F.col("form"))).collect()
    assert sorted((str(r.doc_id), r.text, r.form, r.n_units, r.prefix_chars, r.middle_chars, r.restored) for r in found) == sorted(
        (str(i), *by_hand(i, t), t or "") for i, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_every_cut_of_a_text_of_many_blocks():
    rng = random.Random(6)
    text = "".join(rng.choices(["abc", "x", " ", "é", "😀", "y" * 300], k=3_000))
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    finder = CutFinder(np.frombuffer(text.encode(), np.uint8))
    assert len(text.encode()) > 5 * BLOCK_BYTES and (finder.n_units, finder.n_chars) == (len(units), len(text))
    read = ""
    for n in range(len(units) + 1):
        assert finder.find(n) == (len(read.encode()), len(read))
        read += units[n] if n < len(units) else ""


def test_empty_table(documents):
    assert fill_in_middle(documents([])).collect() == []
