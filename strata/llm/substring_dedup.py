"""Remove passages of many words that occur more than once anywhere in a corpus.

Every window of consecutive words has an anchor: the short word sequence inside
it with the smallest hash. Equal windows have equal anchors, so comparing windows
per anchor finds every repeat. Neighbouring windows that share one anchor form a
stretch, the unit that is moved around, and most stretches are settled cheaply:

* an anchor that occurs once in the corpus rules its stretch out;
* a stretch that occurs as a whole in two places is repeated as a whole, however
  many thousand copies there are.

Where one anchor has more text around it than an index should hold, each of its
windows becomes a stretch of its own with the whole window as anchor, so that a
phrase that stands everywhere is dealt out by what surrounds it.

What is left are stretches that agree in part, at the edges of shared passages.
Their words are fetched and dealt into shards by anchor. For each shard the task
builds a compressed FM-index and streams the shard's stretches through it; a
backward search over its wavelet levels tells which windows occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.flat import Lookup, SpanHasher, Texts, blocks, mix, owners, per_text
from strata.llm.fm_index import FmIndex
from strata.session import ensure_checkpoint_dir

WINDOW = 35
ANCHOR = 12  # words of the short sequence that decides where a window is compared
# Text that one index holds, unless a single window has more.
SHARD_BYTES = 1 << 21
DOCUMENT = ["doc_id", "text_hash"]
_PLACE_BITS = np.uint64(26)


def _anchors(grams: np.ndarray, reach: int) -> np.ndarray:
    """For every run of `reach` neighbours, the place of the smallest, leftmost if equal."""
    place = np.arange(len(grams), dtype=np.uint64) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
    lowest = (grams >> _PLACE_BITS << _PLACE_BITS) | place
    width = 1
    while 2 * width <= reach:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:len(lowest) - (reach - width)], lowest[reach - width:])
    start = np.arange(len(lowest), dtype=np.uint64)
    return (start + ((lowest - start) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1)))).astype(np.int64)


def _stretches(texts: Texts, window: int, crowded: Lookup | None = None) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: text number, anchor, content, first word, windows, bytes.

    With `crowded`, only the windows of those anchors, each as a run with an anchor of its own.
    """
    starts, ends, bounds = texts.words()
    hashes, owner = SpanHasher(texts.data)(starts, ends), owners(bounds)
    if len(hashes) < window:
        return dict.fromkeys(("row", "anchor", "content", "start", "size", "bytes"), np.empty(0, np.int64))
    spans, at = SpanHasher(hashes), np.arange(len(hashes) - ANCHOR + 1)
    grams = spans(at, at + ANCHOR)
    anchor = _anchors(grams, window - ANCHOR + 1)
    at = np.flatnonzero(owner[:len(anchor)] == owner[window - 1:])
    if crowded is None:
        first = np.flatnonzero((np.diff(anchor[at], prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
        size, begin = np.diff(np.append(first, len(at))), at[first]
    else:
        begin = at[crowded.find(grams[anchor[at]])[0]]
        size = np.ones(len(begin), np.int64)
    until = begin + size + window - 1
    key, content = grams[anchor[begin]], spans(begin, until)
    return {"row": owner[begin], "anchor": (key if crowded is None else mix(key ^ content)).view(np.int64),
            "content": content.view(np.int64), "start": begin - bounds[owner[begin]], "size": size,
            "bytes": ends[until - 1] - starts[begin]}


def _find_stretches(docs: DataFrame, window: int, crowded: np.ndarray | None = None) -> DataFrame:
    """The stretches of `docs` (doc_id, text_hash, __text) whose anchor occurs more than once, stored."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = None if crowded is None else Lookup(crowded)
        for batch in batches:
            for first, _, part in blocks(batch.column(2)):
                found = _stretches(part, window, anchors)
                rows = pa.array(found.pop("row") + first)
                yield pa.RecordBatch.from_arrays([*(batch.column(i).take(rows) for i in (0, 1)), *map(pa.array, found.values())],
                                                 names=[*DOCUMENT, *found])

    schema = docs.select(*DOCUMENT).schema
    for name in ("anchor", "content", "start", "size", "bytes"):
        schema = schema.add(name, "long")
    stretches = docs.mapInArrow(cut, schema)
    # Stored, so that the join shuffles it anew: Spark splits the stretches of a hot
    # anchor between tasks only where both sides come straight from a shuffle.
    shared = stretches.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor").checkpoint()
    return stretches.join(shared, "anchor", "left_semi").checkpoint()


def _contents(stretches: DataFrame) -> DataFrame:
    """Each distinct stretch with its number of copies and the place of one, stored."""
    return stretches.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.max("size").alias("size"), F.max("bytes").alias("bytes"),
        F.min(F.struct(*DOCUMENT, "start")).alias("place")).checkpoint()


def _comparable_stretches(docs: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Stretches and their distinct contents, with at most SHARD_BYTES of these, or one, to an anchor."""
    stretches = _find_stretches(docs, window)
    contents = _contents(stretches)
    crowded = contents.groupBy("anchor").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")).filter(
        (F.col("bytes") > SHARD_BYTES) & (F.col("n") > 1)).select("anchor").checkpoint()
    anchors = np.array([r.anchor for r in crowded.collect()], np.int64).view(np.uint64)
    if not len(anchors):
        return stretches, contents
    single = _find_stretches(docs, window, anchors)
    return tuple(found.join(F.broadcast(crowded), "anchor", "left_anti").unionByName(finer)
                 for found, finer in ((stretches, single), (contents, _contents(single))))


def _fetch_words(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The text of each stretch in `wanted` (anchor, content, copies, place, size)."""
    per_document = wanted.groupBy(*(F.col(f"place.{c}").alias(f"__{c}") for c in DOCUMENT)).agg(
        F.collect_list(F.struct("anchor", "content", "copies", F.col("place.start").alias("start"), "size")).alias("stretches"))
    held = docs.join(per_document, _same_document()).select("__text", "stretches")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, part in blocks(batch.column(0)):
                lists = batch.column(1).slice(first, end - first)
                counts, stretch = pc.list_value_length(lists).to_numpy(), lists.flatten()
                starts, ends, bounds = part.words()
                begin = np.repeat(bounds[:-1], counts) + stretch.field("start").to_numpy()
                until = begin + stretch.field("size").to_numpy() + window - 2
                texts = [part.slice(a, b) for a, b in zip(starts[begin].tolist(), ends[until].tolist())]
                yield pa.RecordBatch.from_arrays([*(stretch.field(c) for c in ("anchor", "content", "copies")),
                                                  pa.array(texts, pa.binary()).cast(pa.string())],
                                                 names=["anchor", "content", "copies", "words"])

    return held.mapInArrow(cut, "anchor long, content long, copies long, words string")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows sorted by anchor into tables of about SHARD_BYTES that keep anchors together."""
    held: pa.Table | None = None
    for batch in chain(batches, [None]):
        if batch is not None:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
        if held is None or not len(held):
            continue
        anchors = held["anchor"].to_numpy()
        bytes_before = np.concatenate([[0], np.cumsum(pc.binary_length(held["words"]).to_numpy())[:-1]])
        group = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        shard = bytes_before[group] // SHARD_BYTES
        cuts = group[np.flatnonzero(np.diff(shard, prepend=-1))].tolist() + ([len(held)] if batch is None else [])
        for a, b in zip(cuts, cuts[1:]):
            yield held.slice(a, b - a)
        held = held.slice(cuts[-1])


def _search_shard(shard: pa.Table, window: int) -> pa.RecordBatch:
    """Repeated windows of the shard's single stretches, as [first, end, ...] within each."""
    texts = Texts(shard["words"].combine_chunks())
    starts, ends, bounds = texts.words()
    words = np.unique(SpanHasher(texts.data)(starts, ends), return_inverse=True)[1] + 1
    owner = owners(bounds)
    symbols = np.zeros(len(words) + texts.size, np.int64)  # a zero after every stretch
    symbols[np.arange(len(words)) + owner] = words
    single = shard["copies"].to_numpy() == 1
    first = np.arange(len(words))
    first = first[(first + window <= bounds[owner + 1]) & single[owner]]
    repeated = first[FmIndex(symbols, 2 * window).repeated(symbols, first + owner[first] + window, window)]
    begins = np.flatnonzero((np.diff(repeated, prepend=-2) != 1) | (np.diff(owner[repeated], prepend=-1) != 0))
    row = owner[repeated[begins]]
    until = np.append(begins, len(repeated))[1:] - 1
    return pa.RecordBatch.from_arrays([
        *(shard[c].combine_chunks().take(pa.array(row)) for c in ("anchor", "content")),
        pa.array(repeated[begins] - bounds[row]), pa.array(repeated[until] - repeated[begins] + 1)],
        names=["anchor", "content", "offset", "windows"])


def _same_document():
    return F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.col("text_hash") == F.col("__text_hash"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """`doc_id`, the remaining `text`, `n_words` and `n_removed` for every row of `docs`.

    Each word goes that lies in a window of `window` consecutive words whose
    sequence also starts at another place, in the same document or any other;
    all such places lose it. Windows of fewer than ANCHOR words are an error. The remaining words are joined by single blanks.
    Words are what stands between ASCII white space, compared exactly. NULL and
    short texts have no window and lose nothing; repeated rows repeat each
    other's passages.
    """
    if window < ANCHOR:
        raise ValueError(f"a window has {ANCHOR} words or more, not {window}")
    ensure_checkpoint_dir(docs.sparkSession)
    content = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    docs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(content).alias("text_hash"), content.alias("__text"))
    stretches, contents = _comparable_stretches(docs, window)
    open_anchors = contents.groupBy("anchor").agg(F.count("*").alias("n"), F.min("copies").alias("least")).filter("n > 1 and least = 1")
    words = _fetch_words(docs, contents.join(open_anchors, "anchor", "left_semi"), window)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            yield _search_shard(shard, window)

    partly = words.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        search, "anchor long, content long, offset long, windows long")
    whole = contents.filter("copies > 1").select("anchor", "content", F.lit(0).cast("long").alias("offset"), F.col("size").alias("windows"))
    hits = stretches.join(whole.union(partly), ["anchor", "content"]).select(
        *DOCUMENT, F.struct((F.col("start") + F.col("offset")).alias("start"), "windows").alias("hit"))
    hits = hits.groupBy(*(F.col(c).alias(f"__{c}") for c in DOCUMENT)).agg(F.collect_set("hit").alias("hits"))
    return _remove(docs.join(hits, _same_document(), "left").select("doc_id", "__text", "hits"), window)


def _remove(docs: DataFrame, window: int) -> DataFrame:
    """Cut the hit windows out of `docs` (doc_id, __text, hits)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, part in blocks(batch.column(1)):
                lists = batch.column(2).slice(first, end - first)
                counts, hit = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False), lists.flatten()
                starts, ends, bounds = part.words()
                begin = np.repeat(bounds[:-1], counts) + hit.field("start").to_numpy()
                depth = np.bincount(begin, minlength=len(starts) + 1) - np.bincount(
                    begin + hit.field("windows").to_numpy() + window - 1, minlength=len(starts) + 1)
                kept = np.cumsum(depth)[:-1] == 0
                n_removed = per_text(~kept, bounds)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first), _join(part, starts[kept], ends[kept]),
                    pa.array(np.diff(bounds)), pa.array(n_removed)], names=["doc_id", "text", "n_words", "n_removed"])

    return docs.mapInArrow(cut, docs.select("doc_id").schema.add("text", "string").add("n_words", "long").add("n_removed", "long"))


def _join(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given words of each text, with single blanks between them."""
    # Every word is followed by white space, which becomes the blank; the last
    # word of a text goes without.
    last = np.diff(np.searchsorted(texts.bounds, starts, "right"), append=texts.size + 1) != 0
    edges = np.zeros(len(texts.data) + 1, np.int8)
    edges[starts] += 1
    edges[ends + ~last] -= 1
    data = texts.data.copy()
    data[ends] = 32
    chosen = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    offsets = np.concatenate([[0], np.cumsum(per_text(chosen, texts.bounds))])
    return pa.Array.from_buffers(pa.large_string(), texts.size, [None, pa.py_buffer(offsets), pa.py_buffer(data[chosen])]).cast(pa.string())


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document before and after removing repeated passages."""
    left = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
