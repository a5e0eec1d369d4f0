"""Phrases whose words stand together more often than chance would have it.

Counting every phrase of a corpus would mean to shuffle them all as text. Most are
rare, so a first pass finds those that may be frequent. Phrases are dealt out by
hash, and each part keeps a Misra-Gries summary: a bounded number of counters,
from all of which the same amount is taken when they run out. With more counters
than the part's phrases divided by the threshold, that amount stays below the
threshold, so that every frequent phrase is left at the end. What is left goes into
a bit table of fixed size, and a second pass counts the phrases in it exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.flat import SpanHasher, Texts, mix, owners, pieces
from strata.session import ensure_checkpoint_dir

NO_LANGUAGE = "und"
# Phrases end at these, and words at blanks and tabs too.
BREAKS = b".,;:!?\n\x0b\f\r"
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
IN_WORD = ~(IS_BREAK | np.isin(np.arange(256), list(b" \t")))

# Phrase occurrences (about one for each byte of text) that one summary is made for.
PART_OCCURRENCES = 1 << 23
# Phrases that a task gathers before it passes them on, equal ones as one, and
# counters that it adds to a summary at once.
GATHERED = 1 << 22
ADDED = 1 << 20
# Bits of the table of frequent phrases, and how many of them stand for one phrase: the
# more phrases are frequent, the more of the rare ones would share a single bit with them.
TABLE_BITS = 1 << 27
PROBES = 3
# Different phrases that a task counts before it passes their counts on.
TALLIED = 1 << 18
# Parts whose text (128 MiB) one task may count: each task writes out most of the frequent
# phrases, so small tasks would write more rows than their texts have to tell.
COUNTED_PARTS = 16


@dataclass(frozen=True)
class PhraseBlock:
    """All phrases of `size` words in a block of texts: their first words and their hashes."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    size: int
    first: np.ndarray
    hashes: np.ndarray

    def text(self, i: int) -> bytes:
        """Phrase number `i`, its words a blank apart."""
        first = self.first[i]
        return b" ".join(self.texts.slice(self.starts[first], self.ends[first + self.size - 1]).split())


def _phrases(batch: pa.RecordBatch, longest: int) -> Iterator[PhraseBlock]:
    """The phrases of one to `longest` words of a batch of (lang, text)."""
    names, which = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_inverse=True)
    seeds = np.array([xxhash.xxh64_intdigest(name) for name in names], np.uint64)[which]
    for row, texts, new in pieces(batch.column(1), IN_WORD, lower=True, after=longest - 1):
        starts, ends, bounds = texts.words(IN_WORD)
        owner = row + owners(bounds)
        spans = SpanHasher(mix(SpanHasher(texts.data)(starts, ends) ^ seeds[owner]))
        passage = np.searchsorted(np.flatnonzero(IS_BREAK[texts.data]), starts)
        n_new = np.searchsorted(starts, new)
        for size in range(1, longest + 1):
            first = np.flatnonzero(passage[:max(len(starts) - size + 1, 0)] == passage[size - 1:])
            first = first[:np.searchsorted(first, n_new)]
            yield PhraseBlock(texts, starts, ends, owner, size, first, spans(first, first + size))


def _part_of(hashes: np.ndarray, n_parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)


def _scattered(keys: np.ndarray) -> np.ndarray:
    """Other 32-bit keys, one for each, that lie far apart where `keys` are close."""
    return (keys * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)


def _listed(hashes: np.ndarray, table: np.ndarray, n_parts: int) -> np.ndarray:
    """Which hashes have all their bits in the table: every listed one, and hardly any other."""
    part_bits = np.uint64(8 * len(table) // n_parts)
    hits, keys, start = np.arange(len(hashes)), hashes & np.uint64(0xFFFFFFFF), _part_of(hashes, n_parts) * part_bits
    for _ in range(PROBES):
        bit = start + ((keys * part_bits) >> np.uint64(32))
        there = np.flatnonzero((table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1)
        hits, keys, start = hits[there], _scattered(keys[there]), start[there]
    return hits


class Summary:
    """Misra-Gries counters of 32-bit keys; summaries of the same keys can be added up.

    A key's count is at most `missing` too low, which stays below `threshold`.
    Where that can't be had with `capacity` counters, their number doubles.
    """

    def __init__(self, capacity: int, threshold: int):
        self.capacity, self.threshold, self.missing = capacity, threshold, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        self.keys = keys[first]
        self.counts = np.add.reduceat(counts[order], first) if len(first) else counts
        while len(self.keys) > self.capacity:
            surplus = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.missing + surplus >= self.threshold:
                self.capacity *= 2
                continue
            self.missing += surplus
            left = self.counts > surplus
            self.keys, self.counts = self.keys[left], self.counts[left] - surplus

    def frequent(self) -> np.ndarray:
        """Every key that may have come up `threshold` times."""
        return self.keys[self.counts + self.missing >= self.threshold]


def _local_summaries(texts: DataFrame, longest: int, n_parts: int) -> DataFrame:
    """Exact summaries of what each task has gathered, one row for each part."""

    def pack(gathered: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.sort(np.concatenate(gathered))
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        counts, hashes = np.diff(np.append(first, len(hashes))).astype(np.uint32), hashes[first]
        edges = np.searchsorted(_part_of(hashes, n_parts), np.arange(n_parts + 1))
        keys, once = hashes.astype(np.uint32), counts == 1
        parts = [(i, keys[a:b][once[a:b]].tobytes(), keys[a:b][~once[a:b]].tobytes(), counts[a:b][~once[a:b]].tobytes())
                 for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts)], names=["part", "once", "keys", "counts"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for block in _phrases(batch, longest):
                gathered.append(block.hashes)
                size += len(block.hashes)
                if size > GATHERED:
                    yield pack(gathered)
                    gathered, size = [], 0
        if size:
            yield pack(gathered)

    return texts.mapInArrow(gather, "part long, once binary, keys binary, counts binary")


def _frequent_table(texts: DataFrame, longest: int, min_count: int) -> tuple[np.ndarray, int]:
    """Bits for each phrase that may be frequent, and how many parts the table has."""
    occurrences = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_parts = 1 + occurrences // PART_OCCURRENCES
    part_bits = TABLE_BITS // n_parts // 8 * 8 + 8
    capacity = 1 + 8 * PART_OCCURRENCES // min_count  # four times what is needed, so that few rare phrases are left

    def bits(summary: Summary) -> bytes:
        table, keys = np.zeros(part_bits, bool), summary.frequent().astype(np.uint64)
        for _ in range(PROBES):
            table[(keys * np.uint64(part_bits)) >> np.uint64(32)] = True
            keys = _scattered(keys)
        return np.packbits(table, bitorder="little").tobytes()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary, waiting, size = None, Summary(capacity, min_count), [], 0

        def settle():
            if waiting:
                summary.add(*(np.concatenate(x) for x in zip(*waiting)))
            waiting.clear()

        for batch in batches:
            for number, once, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if part is not None and number != part:
                    settle()
                    yield pa.RecordBatch.from_pydict({"part": [part], "bits": [bits(summary)]})
                    summary, size = Summary(capacity, min_count), 0
                part = number
                once = np.frombuffer(once, np.uint32)
                waiting += [(once, np.ones(len(once), np.int64)),
                            (np.frombuffer(keys, np.uint32), np.frombuffer(counts, np.uint32).astype(np.int64))]
                size += len(once) + len(keys) // 4
                if size > ADDED:
                    settle()
                    size = 0
        if part is not None:
            settle()
            yield pa.RecordBatch.from_pydict({"part": [part], "bits": [bits(summary)]})

    local = _local_summaries(texts, longest, n_parts)
    merged = (local.repartition(n_parts, "part").sortWithinPartitions("part").mapInArrow(merge, "part long, bits binary"))
    table = np.zeros(n_parts * part_bits // 8, np.uint8)
    for part, found in zip(*(c.to_pylist() for c in merged.toArrow().columns)):
        table[part * part_bits // 8:(part + 1) * part_bits // 8] = np.frombuffer(found, np.uint8)
    return table, n_parts


def _counts(langs: pa.Array, sizes: np.ndarray, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([langs, pa.array(sizes), phrases, pa.array(n)], names=["lang", "size", "phrase", "n"])


class Tally:
    """Counts of phrases over many blocks of texts; each phrase is written out once."""

    def __init__(self):
        self.hashes, self.number = np.empty(0, np.uint64), np.empty(0, np.int64)  # by hash
        self.n, self.langs, self.sizes, self.phrases = np.empty(0, np.int64), [], [], []  # by number

    def add(self, block: PhraseBlock, chosen: np.ndarray, langs: pa.Array) -> None:
        """Count the phrases `chosen` in a block; `langs` are the languages of its batch."""
        hashes, example, n = np.unique(block.hashes[chosen], return_index=True, return_counts=True)
        place = np.searchsorted(self.hashes, hashes)
        known = np.isin(hashes, self.hashes, assume_unique=True)
        self.n[self.number[place[known]]] += n[known]
        place, example = place[~known], chosen[example[~known]]
        self.hashes = np.insert(self.hashes, place, hashes[~known])
        self.number = np.insert(self.number, place, len(self.n) + np.arange(len(place)))
        self.n = np.concatenate([self.n, n[~known]])
        self.langs.append(langs.take(pa.array(block.row[block.first[example]])))
        self.sizes.append(np.full(len(example), block.size, np.int32))
        self.phrases.append(pa.array([block.text(i) for i in example.tolist()], pa.binary()).cast(pa.string()))

    def rows(self) -> pa.RecordBatch:
        return _counts(pa.concat_arrays(self.langs), np.concatenate(self.sizes), pa.concat_arrays(self.phrases), self.n)


def _counts_by_task(texts: DataFrame, min_count: int, longest: int) -> DataFrame:
    """What each task has counted of the phrases that may be frequent, and of all words."""
    context = texts.sparkSession.sparkContext
    found = _frequent_table(texts, longest, min_count)
    shared, tasks = context.broadcast(found), max(2 * context.defaultParallelism, found[1] // COUNTED_PARTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, n_parts = shared.value
        tally, words = Tally(), Counter()
        for batch in batches:
            langs = batch.column(0)
            for block in _phrases(batch, longest):
                if block.size == 1:
                    rows, n = np.unique(block.row[block.first], return_counts=True)
                    for lang, found in zip(langs.take(pa.array(rows)).to_pylist(), n.tolist()):
                        words[lang] += found
                tally.add(block, _listed(block.hashes, table, n_parts), langs)
                if len(tally.n) > TALLIED:
                    yield tally.rows()
                    tally = Tally()
        if len(tally.n):
            yield tally.rows()
        yield _counts(pa.array(list(words), pa.string()), np.zeros(len(words), np.int32), pa.array([""] * len(words), pa.string()),
                      np.array(list(words.values()), np.int64))

    return texts.coalesce(tasks).mapInArrow(count, "lang string, size int, phrase string, n long")


def frequent_phrases(docs: DataFrame, min_count: int, longest: int = 5) -> DataFrame:
    """Exact counts of all phrases of `docs` (lang, text) with `min_count` occurrences or more.

    Returns `lang`, `size` (words), `phrase` (words a blank apart) and `n`. A row of
    size 0 holds the number of all words of a language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counted = _counts_by_task(texts, min_count, longest)
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= min_count) | (F.col("size") == 0))


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, contained_percent: int = 100,
                 top: int = 2000) -> DataFrame:
    """The phrases of each language of `docs` (lang, text) that are most telling.

    A phrase has 2 to `longest` words, without a punctuation mark or line break
    between them, and `min_count` occurrences or more. It is cut in two where its
    parts explain it best: `score` is 1000 times how often it occurs (`a`), compared
    with what the counts `l` and `r` of its parts let expect among all `n` words,
    rounded down. A phrase is left out if a longer one that contains it, and is as
    frequent itself, occurs at least `contained_percent` % as often.

    Returns the first `top` of each language by score, count and phrase, with their
    `rank`. Case of A-Z doesn't matter. Documents without a language form one of their
    own, `und`; NULL texts and empty ones have no words, repeated rows count each
    time, and an empty table gives none. All numbers are exact.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = frequent_phrases(docs, min_count, longest).checkpoint()
    words = F.split("phrase", " ")
    total = counted.filter("size = 0").select("lang", F.col("n").alias("total"))
    known = counted.filter("size > 0").select("lang", "phrase", "n")
    part = lambda begin, size: F.array_join(F.slice(words, begin, size), " ")

    phrases = counted.filter("size > 1").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "size", "a", "k", part(F.lit(1), F.col("k")).alias("head"),
        part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
            .join(known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
            .join(total, "lang"))
    score = F.expr("(1000BD * cast(a AS decimal(17,0)) * cast(total AS decimal(17,0)))"
                   " div (cast(l AS decimal(17,0)) * cast(r AS decimal(17,0)))")
    scored = cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = phrases.filter("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn(
        "begin", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    longer = inside.select("lang", "a", part(F.col("begin"), F.col("length")).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a")))
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")

    # A language may hold most of the phrases, so its best are first found in shares.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = ranked.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).filter(F.col("place") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return best.withColumn("rank", rank).filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 most telling phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
