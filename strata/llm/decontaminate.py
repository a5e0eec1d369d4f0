"""Find benchmark passages in documents, word for word.

A document is contaminated where a window of consecutive benchmark words (an
item's whole text, if that is shorter) occurs in it. Comparing every window with
every position is avoided by a filter that drops no match: a window can only
occur where its rarest short shingle does. So one pass counts how often the
benchmark's shingles occur in all documents, each window is filed under its
rarest one, and a second pass looks up only those. What the lookup finds must
fit into the document around that shingle, then agree word by word.

Both passes are maps over the documents; no document is shuffled. The benchmark
travels to the tasks in blocks of bounded size, one pair of passes per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.flat import ALPHANUMERIC, Lookup, SpanHasher, Texts, blocks, owners
from strata.session import ensure_checkpoint_dir

SHINGLE = 3
# Benchmark text sent to the tasks at once; more is worked off in further blocks.
BLOCK_BYTES = 16 << 20


@dataclass
class Windows:
    """Distinct benchmark windows: `words[start:start + size]`, and whose they are."""

    words: np.ndarray
    start: np.ndarray
    size: np.ndarray
    item_names: list[str]
    window_items: np.ndarray  # item numbers, window by window
    items_from: np.ndarray


class _Words:
    """Word hashes of a block of texts, and hashes of spans of words."""

    def __init__(self, texts: Texts):
        starts, ends, self.bounds = texts.words(ALPHANUMERIC)
        self.hashes = SpanHasher(texts.data)(starts, ends)
        self.spans = SpanHasher(self.hashes)

    def shingles(self, size: int) -> np.ndarray:
        """A hash for every position where `size` words are left in the block."""
        at = np.arange(max(0, len(self.hashes) - size + 1))
        return self.spans(at, at + size)


def _windows(items: pa.Table, window: int) -> Windows:
    """All windows of the items, equal ones once."""
    texts = Texts(items["text"].combine_chunks(), lower=True)
    words = _Words(texts)
    count = np.diff(words.bounds)
    many = np.where(count > 0, np.maximum(count - window + 1, 1), 0)
    item = np.repeat(np.arange(len(count)), many)
    start = words.bounds[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(many) - many, many)
    size = np.minimum(count, window)[item]
    _, first, same = np.unique(words.spans(start, start + size), return_index=True, return_inverse=True)
    order = np.argsort(same, kind="stable")
    return Windows(words.hashes, start[first], size[first], [i or "" for i in items["item"].to_pylist()],
                   item[order], np.concatenate([[0], np.cumsum(np.bincount(same, minlength=len(first)))]))


def _shingles_of(windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every window's shingles: window number, offset in it, length and hash."""
    length = np.minimum(windows.size, SHINGLE)
    many = windows.size - length + 1
    window = np.repeat(np.arange(len(many)), many)
    offset = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many)
    at = windows.start[window] + offset
    return window, offset, length[window], SpanHasher(windows.words)(at, at + length[window])


def _count_shingles(texts: DataFrame, keys: np.ndarray, sizes: list[int]) -> np.ndarray:
    """How often each shingle of the sorted `keys` occurs in all of `texts`."""
    shared = texts.sparkSession.sparkContext.broadcast(Lookup(keys))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, total = shared.value, np.zeros(len(keys), np.int64)
        for batch in batches:
            for _, _, part in blocks(batch.column(0), lower=True):
                words = _Words(part)
                for size in sizes:
                    total += np.bincount(lookup.find(words.shingles(size))[1], minlength=len(keys))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["shingle", "n"])

    counts = (texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(len(keys), np.int64)
    out[counts["shingle"].to_numpy()] = counts["n"].to_numpy()
    return out


def _match(words: _Words, windows: Windows, sizes: list[int], lookup: Lookup, filed: np.ndarray,
           filed_from: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of windows: first word in the block, and window number."""
    none = np.empty(0, np.int64)
    owner, found = owners(words.bounds), [(none, none)]
    for size in sizes:
        place, key = lookup.find(words.shingles(size))
        many = filed_from[key + 1] - filed_from[key]
        place = np.repeat(place, many)
        rank = np.arange(len(place)) - np.repeat(np.cumsum(many) - many, many)
        window = filed[np.repeat(filed_from[key], many) + rank]
        begin = place - offset[window]
        end = begin + windows.size[window]
        # The whole window must lie inside the text that holds the shingle.
        text = owner[place]
        fits = (begin >= words.bounds[text]) & (end <= words.bounds[text + 1])
        begin, window = begin[fits], window[fits]
        for step in range(int(windows.size[window].max(initial=0))):
            inside = step < windows.size[window]
            same = ~inside
            same[inside] = words.hashes[begin[inside] + step] == windows.words[windows.start[window[inside]] + step]
            begin, window = begin[same], window[same]
        found.append((begin, window))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """Add what `docs` share with `items` (item_id, text), and drop the text column.

    New columns: `n_words`; `hits`, the runs of words covered by occurring
    windows as [start, end, start, end, ...]; `item_ids`, the distinct ids (as
    text, sorted) of items with an occurring window. A word is a run of ASCII
    letters, digits and non-ASCII characters, compared without ASCII case. NULL
    and wordless texts have no words and no hits; such items match nothing. Rows
    with the same item_id are one item, a NULL id reads as the empty text, and
    repeated documents are searched one by one. An empty benchmark hits nothing.
    """
    new = ("n_words", "hits", "item_ids")
    kept = [c for c in docs.columns if c not in (text, *new)]
    items = items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = 1 + size // BLOCK_BYTES
    found = docs.select(*(F.col(f"`{c}`") for c in kept), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<long>").alias("hits"), F.array().cast("array<string>").alias("item_ids"),
                        F.col(f"`{text}`").cast("string").alias("__text"))
    for number in range(n_blocks):
        if number:
            ensure_checkpoint_dir(docs.sparkSession)
            found = found.checkpoint()  # so that one block at a time is in the tasks' memory
        block = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == number) if n_blocks > 1 else items
        found = _search_block(found, block.toArrow(), window, number == n_blocks - 1)
    return found


def _search_block(docs: DataFrame, items: pa.Table, window: int, last: bool) -> DataFrame:
    windows = _windows(items, window)
    owner, offset, length, shingle = _shingles_of(windows)
    sizes = np.unique(length).tolist()
    keys = np.unique(shingle)
    counts = _count_shingles(docs.select("__text"), keys, sizes) if len(keys) else keys
    # File every window under its rarest shingle; one that never occurs rules it out.
    rarity = counts[np.searchsorted(keys, shingle)]
    order = np.lexsort((offset, rarity, owner))
    prefix = order[np.flatnonzero(np.diff(owner[order], prepend=-1))]
    prefix = prefix[rarity[prefix] > 0]
    offsets = np.zeros(len(windows.start), np.int64)
    offsets[owner[prefix]] = offset[prefix]
    lookup = Lookup(shingle[prefix])
    prefix = prefix[np.argsort(shingle[prefix], kind="stable")]
    filed_from = np.append(np.searchsorted(shingle[prefix], lookup.keys), len(prefix))
    shared = docs.sparkSession.sparkContext.broadcast((windows, sizes, lookup, owner[prefix], filed_from, offsets))
    names, out = docs.columns, docs.drop("__text") if last else docs

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, sizes, *index = shared.value
        for batch in batches:
            columns = dict(zip(names, batch.columns))
            n_words, hits, item_ids = [], columns["hits"].to_pylist(), columns["item_ids"].to_pylist()
            for first, _, part in blocks(columns["__text"], lower=True):
                words = _Words(part)
                n_words.append(np.diff(words.bounds))
                begin, which = _match(words, windows, sizes, *index)
                row = owners(words.bounds)[begin]
                for i in np.unique(row).tolist():
                    mine = row == i
                    start = begin[mine] - words.bounds[i]
                    hits[first + i] = _merge(hits[first + i], start, start + windows.size[which[mine]])
                    numbers = {n for w in np.unique(which[mine]).tolist()
                               for n in windows.window_items[windows.items_from[w]:windows.items_from[w + 1]].tolist()}
                    item_ids[first + i] = sorted({*item_ids[first + i], *(windows.item_names[n] for n in numbers)},
                                                 key=str.encode)
            columns["n_words"] = pa.array(np.concatenate(n_words) if n_words else [], pa.int64())
            columns["hits"] = pa.array(hits, pa.list_(pa.int64()))
            columns["item_ids"] = pa.array(item_ids, pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([columns[c] for c in out_names], names=out_names)

    out_names = out.columns
    return docs.mapInArrow(search, out.schema)


def _merge(runs: list[int], starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """Join overlapping and touching runs, those in `runs` included."""
    starts = np.concatenate([np.array(runs[::2], np.int64), starts])
    ends = np.concatenate([np.array(runs[1::2], np.int64), ends])
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    last = np.append(first[1:] - 1, len(starts) - 1)
    return np.column_stack([starts[first], reach[last]]).ravel().tolist()


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that benchmark items cover, and the items' ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    signed = F.transform("hits", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    covered = F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)
    return found.select("doc_id", "n_words", covered.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
