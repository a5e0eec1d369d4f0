"""Documents that share most of their word shingles, found exactly.

All shingles have one global order, that of their hashes, which is cut into
fragments. Two sets that are similar enough differ in so few shingles that, with
more fragments than those, they agree in some fragments as a whole. Sets are
therefore filed under each of their fragments, and only sets that share as many
files as similar ones must are compared. How many shingles they have in common is
counted fragment by fragment, in tasks of their own, and summed up for each pair.

Equal sets are one class throughout. Within a file, the set that is most like all
others is compared with each of them first, which joins a family of copies with as
many comparisons as it has members. What is still apart then meets by its rarest
shingles: edited copies of one text have most shingles in common, but are similar
only if they also share some that few others have.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.flat import SpanHasher, mix, pieces
from strata.session import ensure_checkpoint_dir

# Sizes of the sets that are filed alike grow by this factor.
LEVEL_GROWTH = 1.3
# Fragments beyond those that may differ: similar sets agree in at least that many, by share of the former.
AGREEING = 0.25
# Fragments that overlaps are counted in.
COUNTED_FRAGMENTS = 8
# A bitmap of candidate sets, of fixed size, spares tasks the shingles of all others.
FILTER_BITS = 1 << 27


def _shingle_sets(column: pa.Array, shingle: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's row and distinct shingle hashes, sorted."""
    for _, parts in groupby(pieces(column, lower=True, after=shingle - 1), key=lambda part: part[0]):
        found = {}
        for first, texts, new in parts:
            starts, ends, bounds = texts.words()
            spans = SpanHasher(SpanHasher(texts.data)(starts, ends))
            n_new = int(np.searchsorted(starts, new))
            for row, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist()), first):
                size = min(shingle, b - a) if row not in found else shingle
                begin = np.arange(a, min(b - size + 1, n_new) if size else a)
                found.setdefault(row, []).append(spans(begin, begin + size))
        for row, hashes in found.items():
            yield row, np.unique(np.concatenate(hashes))


@cache
def _level(number: int, percent: int) -> tuple[int, int, int, int]:
    """The smallest set of a level, its number of fragments, how many of them are to spare, and in how many
    similar sets agree at least."""
    smallest = 1
    for _ in range(number):
        smallest = max(smallest + 1, math.ceil(smallest * LEVEL_GROWTH))
    largest = max(smallest + 1, math.ceil(smallest * LEVEL_GROWTH)) - 1
    differing = (100 - percent) * 2 * largest // (100 + percent)
    agreeing = 1 + int(AGREEING * differing)
    # Fragments that are empty in both sets don't tell anything. Some are to spare,
    # so that few sets have more empty ones than that; these file them too.
    spare = 0
    while True:
        count, empty = differing + agreeing + spare, spare + 1
        choices = math.lgamma(count + 1) - math.lgamma(empty + 1) - math.lgamma(max(count - empty, 0) + 1)
        if empty >= count or choices + smallest * math.log1p(-empty / count) < math.log(1e-4):
            return smallest, count, spare, agreeing
        spare += 1


def _levels(size: int, percent: int) -> Iterator[int]:
    """The levels at which a set meets all sets that may be similar: its own, and the next if close."""
    number = 0
    while _level(number + 1, percent)[0] <= size:
        number += 1
    yield number
    if 100 * size >= percent * _level(number + 1, percent)[0]:
        yield number + 1


def _files(hashes: np.ndarray, spans: SpanHasher, percent: int) -> np.ndarray:
    """Where to file a set: a hash for each fragment and its content."""
    files = []
    for level in _levels(len(hashes), percent):
        _, count, spare, _ = _level(level, percent)
        fragment = ((hashes >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        start = np.flatnonzero(np.concatenate([[True], fragment[1:] != fragment[:-1]]))
        name = mix(fragment[start] + np.uint64(level << 32))
        files.append(mix(spans(start, np.append(start[1:], len(hashes))) ^ name))
        if count - len(start) > spare:
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), fragment[start])
            files.append(mix(empty + np.uint64(level << 32)))
    return np.concatenate(files)


def _name(hashes: np.ndarray) -> int | None:
    return int(SpanHasher(hashes)(np.zeros(1, int), np.array([len(hashes)])).view(np.int64)[0]) if len(hashes) else None


def _sets(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """`doc_id`, `set` (a hash of the shingles; NULL without any), `n_shingles` and `agreeing`, the number of files
    that it shares with any similar set at least.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, hashes in _shingle_sets(batch.column(1), shingle):
                rows.append((_name(hashes), len(hashes), _level(next(_levels(len(hashes), percent)), percent)[-1]))
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], names=schema.names)

    schema = docs.select("doc_id").schema
    for name in ("set", "n_shingles", "agreeing"):
        schema = schema.add(name, "long")
    return docs.mapInArrow(measure, schema)


def _filed_sets(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """A row (`file`, `set`) for each place where a set is filed; a task files equal sets once."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filed = {None}
        for batch in batches:
            for _, hashes in _shingle_sets(batch.column(0), shingle):
                if (name := _name(hashes)) not in filed:
                    filed.add(name)
                    files = _files(hashes, SpanHasher(hashes), percent).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(files), pa.array(np.full(len(files), name))], names=["file", "set"])

    return docs.select("text").mapInArrow(file, "file long, set long")


def _set_fragments(docs: DataFrame, shingle: int, wanted: DataFrame) -> DataFrame:
    """The shingles of the `wanted` sets (and of a few others) as `set`, `fragment` and `hashes`."""
    bit = F.pmod(F.col("set"), F.lit(FILTER_BITS)) + 1  # buckets and their bits count from one
    found = wanted.groupBy(F.call_function("bitmap_bucket_number", bit).alias("bucket")).agg(
        F.call_function("bitmap_construct_agg", F.call_function("bitmap_bit_position", bit)).alias("bits")).toArrow()
    table = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for bucket, bits in zip(found["bucket"].to_pylist(), found["bits"].to_pylist()):
        table[bucket - 1] = np.frombuffer(bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(table.ravel())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = {None}
        for batch in batches:
            for _, hashes in _shingle_sets(batch.column(0), shingle):
                if (name := _name(hashes)) in told:
                    continue
                place = name % FILTER_BITS
                if not shared.value[place >> 3] >> (place & 7) & 1:
                    continue
                told.add(name)
                edges = np.searchsorted(hashes, np.arange(1, COUNTED_FRAGMENTS, dtype=np.uint64) << np.uint64(61))
                parts = [(name, i, part.view(np.int64)) for i, part in enumerate(np.split(hashes, edges)) if len(part)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts)], names=["set", "fragment", "hashes"])

    return docs.select("text").mapInArrow(cut, "set long, fragment long, hashes array<long>").dropDuplicates(["set", "fragment"])


def _sizes_allow(percent: int) -> Column:
    return 100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")


def _meeting(sets: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of `sets` (`member`, `family`) from different families that may be similar.

    With the shingles of all sets in one order, the rarest first, similar sets share one
    of their first, and enough can follow behind it in both.
    """
    sets = sets.withColumn("set", F.col("member.set"))
    shingles = fragments.join(sets.select("set"), "set").select("set", F.explode("hashes").alias("shingle"))
    often = shingles.groupBy("shingle").agg(F.count("*").alias("often")).filter("often > 1")
    # Shingles of one set alone come first, so what is left from any other one on doesn't depend on them.
    from_last = Window.partitionBy("set").orderBy(F.desc("often"), F.desc("shingle"))
    shared = shingles.join(often, "shingle").select("set", "shingle", F.row_number().over(from_last).alias("left"))
    first = shared.join(sets, "set").filter(100 * F.col("left") >= percent * F.col("member.n")).checkpoint()
    side = lambda name: first.select("shingle", *(F.col(c).alias(f"{c}_{name}") for c in ("family", "left")), F.col("member").alias(name))
    return side("a").join(side("b"), "shingle").filter(
        (F.col("family_a") < F.col("family_b")) & _sizes_allow(percent)
        & ((100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("a.n") + F.col("b.n")))).select("a", "b").distinct()


def _similar(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The `pairs` (a, b) of sets that are similar: overlaps counted by fragment, then summed."""
    pairs = pairs.select(*(F.col(f"{x}.{y}").alias(f"{y}_{x}") for x in "ab" for y in ("set", "n")))
    side = lambda name: fragments.select(F.col("set").alias(f"set_{name}"), "fragment", F.col("hashes").alias(f"hashes_{name}"))
    partial = pairs.join(side("a"), "set_a").join(side("b"), ["set_b", "fragment"]).select(
        *pairs.columns, F.size(F.array_intersect("hashes_a", "hashes_b")).alias("common"))
    summed = partial.groupBy(*pairs.columns).agg(F.sum("common").alias("common"))
    return summed.filter(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select(
        F.col("set_a").alias("a"), F.col("set_b").alias("b"))


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, text: str = "text",
                      doc_id: str = "doc_id") -> DataFrame:
    """One row per document: its id, `n_shingles` and `component_id`.

    Documents are linked when their distinct shingles of `shingle` words have at
    least `percent` % of their union in common; `component_id` is the smallest id
    reachable over links, the document's own included. Words end at white space, and
    case of A-Z doesn't matter. A text of fewer words is one shingle. NULL texts and
    those without words have no shingles and are linked with nothing. Repeated rows
    stay, and an empty table gives none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    sets = _sets(docs, shingle, percent).checkpoint()
    # One shuffle and one sort find the files of several sets and their members.
    in_file = Window.partitionBy("file")
    filed = _filed_sets(docs, shingle, percent).withColumns(
        {"low": F.min("set").over(in_file), "high": F.max("set").over(in_file), "members": F.count("*").over(in_file)})
    members = filed.filter("low <> high").select("file", "set", "members").distinct().checkpoint()

    # A set that copies were made of shares more fragments with them than they do with each other.
    likeness = members.groupBy("set").agg(F.sum("members").alias("likeness"), F.count("*").alias("files"))
    near = likeness.join(sets.select("set", F.col("n_shingles").alias("n"), "agreeing").distinct(), "set").filter(
        "files >= agreeing").select("set", F.struct("set", "n", "agreeing").alias("member"), "likeness").checkpoint()
    fragments = _set_fragments(docs, shingle, near.select("set")).checkpoint()
    members = members.join(near, "set").select("file", "member", "likeness")
    core = members.groupBy("file").agg(F.max_by("member", F.struct("likeness", "member")).alias("core"))
    led = members.join(core, "file").filter("member <> core").groupBy("member", "core").agg(F.count("*").alias("files"))
    stars = led.groupBy(F.col("member").alias("a")).agg(F.max_by("core", F.struct("files", "core")).alias("b"))
    joined = connected_components(_similar(stars.filter(_sizes_allow(percent)), fragments, percent))

    families = members.join(joined, F.col("member.set") == F.col("node"), "left").select(
        "file", "member", F.coalesce("component", "member.set").alias("family"))
    mixed = families.groupBy("file").agg(F.min("family").alias("low"), F.max("family").alias("high")).filter("low <> high")
    apart = families.join(mixed, "file").groupBy("member", "family").agg(F.count("*").alias("files")).filter("files >= member.agreeing")
    families = connected_components(_similar(_meeting(apart, fragments, percent), fragments, percent).union(joined))

    rooted = sets.select("doc_id", "set", "n_shingles").join(families, F.col("set") == F.col("node"), "left").withColumn("root", F.coalesce("component", "set"))
    lowest = rooted.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return rooted.join(lowest, "root", "left").select(
        F.col("doc_id").alias(doc_id), "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("lowest")).alias("component_id"))


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingles and component of every document, linked at 85 % of common four-word shingles."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4, percent=85)
