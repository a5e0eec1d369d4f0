"""Fill-in-the-middle training texts: a document's middle part moves to its end.

A model that reads the parts in this order learns to fill a gap from what stands
on both sides. Texts are cut between units (a run of ASCII letters, or any other
single character), at places that a hash of the document's id decides, so every
run cuts alike.

To cut a text of any length without a list of its units, the text is seen as
blocks of fixed size. A Fenwick tree holds how many units and how many characters
begin in them; descending it finds the block of a cut, and only that block is
looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
BLOCK_BYTES = 4096
# Blocks that are counted in one go, so that a very long text needs little memory.
BLOCKS_AT_ONCE = 256

_LETTER = np.zeros(256, bool)
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1] = True


def _begins(data: np.ndarray, start: int, end: int) -> np.ndarray:
    """For the bytes from `start` to `end`: does a unit, and does a character, begin here?"""
    part = data[start:end]
    character = (part & 0xC0) != 0x80
    letter = _LETTER[data[max(start - 1, 0):end]]
    if not start:
        letter = np.concatenate([[False], letter])
    return np.stack([character & ~(letter[1:] & letter[:-1]), character])


class CutFinder:
    """A Fenwick tree over the blocks of one UTF-8 text: units and characters that begin in them."""

    def __init__(self, data: np.ndarray):
        self.data, counts = data, [np.zeros((2, 1), np.int64)]
        for start in range(0, len(data), BLOCKS_AT_ONCE * BLOCK_BYTES):
            begins = _begins(data, start, min(start + BLOCKS_AT_ONCE * BLOCK_BYTES, len(data)))
            counts.append(np.add.reduceat(begins, range(0, begins.shape[1], BLOCK_BYTES), axis=1, dtype=np.int64))
        self.tree = np.concatenate(counts, axis=1)
        self.n_units, self.n_chars = self.tree.sum(axis=1).tolist()
        step = 1
        while 2 * step < self.tree.shape[1]:
            upper = self.tree[:, 2 * step::2 * step]
            upper += self.tree[:, step::2 * step][:, :upper.shape[1]]
            step *= 2
        self.top = step

    def find(self, units: int) -> tuple[int, int]:
        """Where the first `units` units end: in bytes and in characters."""
        if units >= self.n_units:
            return len(self.data), self.n_chars
        block, chars, step = 0, 0, self.top
        while step:
            if block + step < self.tree.shape[1] and self.tree[0, block + step] <= units:
                block += step
                units -= int(self.tree[0, block])
                chars += int(self.tree[1, block])
            step //= 2
        start = block * BLOCK_BYTES
        unit, character = _begins(self.data, start, min(start + BLOCK_BYTES, len(self.data)))
        inside = int(np.flatnonzero(unit)[units])
        return start + inside, chars + int(np.count_nonzero(character[:inside]))


def _rearrange(text: pa.Buffer, form: str, draws: tuple[int, int]) -> tuple[bytes, int, int | None, int | None]:
    """The training text, its number of units, and the characters of prefix and middle."""
    cuts = CutFinder(np.frombuffer(text, np.uint8))
    if form == "plain":
        return text.to_pybytes(), cuts.n_units, None, None
    (a, chars_a), (b, chars_b) = (cuts.find(units) for units in sorted(d % (cuts.n_units + 1) for d in draws))
    whole = memoryview(text)
    prefix, middle, suffix = whole[:a], whole[a:b], whole[b:]
    p, s, m = (mark.encode() for mark in MARKS)
    parts = (p, prefix, s, suffix, m, middle) if form == "psm" else (s, suffix, p, prefix, m, middle)
    return b"".join(parts), cuts.n_units, chars_a, chars_b - chars_a


def _draw(doc_id: Column, seed: int, number: int) -> Column:
    """The `number`-th of a document's evenly spread 32-bit numbers."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1,
                   text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """`docs` with the text column rearranged, and what `restore` needs to undo it.

    New columns: `form`, `n_units`, `prefix_chars` and `middle_chars`. In the form
    `psm` the text reads prefix, suffix, middle, each after its mark; in `spm` (of
    the rest, `suffix_first_percent`) the suffix comes first. `plain` texts are as
    they were, and have no prefix and middle: `plain_percent` of all, those that
    hold a mark themselves, and empty ones, which NULL texts count as.

    Rows are independent: repeated rows come out alike, an empty table stays
    empty. Documents without an id are cut as if they shared one.
    """
    new = ("form", "n_units", "prefix_chars", "middle_chars")
    content, draws = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")), [_draw(F.col(f"`{doc_id}`"), seed, i) for i in (1, 2, 3, 4)]
    marked = F.lit(False)
    for mark in MARKS:
        marked |= content.contains(mark)
    form = (F.when((content == "") | marked | (draws[2] % 100 >= 100 - plain_percent), "plain")
            .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    kept = [c for c in docs.columns if c not in (text, *new)]
    source = docs.select(*(F.col(f"`{c}`") for c in kept), content.alias(text), form.alias("form"),
                         draws[0].alias("__first"), draws[1].alias("__second"))
    names = [*kept, text, *new]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, forms, *draws = batch.columns[len(kept):]
            texts = texts.cast(pa.large_binary())
            rows = [_rearrange(texts[i].as_buffer(), form, pair)
                    for i, (form, *pair) in enumerate(zip(forms.to_pylist(), *(d.to_pylist() for d in draws)))]
            moved, *numbers = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array(moved, pa.binary()).cast(pa.string()), forms,
                 *(pa.array(n, pa.int64()) for n in numbers)], names=names)

    schema = source.drop("__first", "__second", "form").schema
    for name, kind in zip(new, ("string", "long", "long", "long")):
        schema = schema.add(name, kind)
    return source.mapInArrow(rearrange, schema)


def restore(text: Column, form: Column) -> Column:
    """The text as it was before `fill_in_middle`."""
    after = lambda mark, c: F.split_part(c, F.lit(mark), F.lit(2))
    before = lambda mark, c: F.split_part(c, F.lit(mark), F.lit(1))
    middle = after(MIDDLE, text)
    psm = F.concat(before(SUFFIX, after(PREFIX, text)), middle, before(MIDDLE, after(SUFFIX, text)))
    spm = F.concat(before(MIDDLE, after(PREFIX, text)), middle, before(PREFIX, after(SUFFIX, text)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document is cut, with digests of the rearranged and of the restored text."""
    docs = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("text", 256).alias("output_sha256"), F.sha2(restore(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
