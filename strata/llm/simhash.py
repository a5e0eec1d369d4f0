"""Near-duplicate documents by the Hamming distance of SimHash fingerprints.

A fingerprint has a bit set where more than half of the text's word shingles
hash to one. To find all pairs within d bits without comparing everything, the
64 bits are cut into d + 3 blocks: d flipped bits leave at least three blocks
alone, so each fingerprint is filed once for every choice of three blocks, and
fingerprints that share a file are compared by their distance.

Copies collapse before any of this: only distinct fingerprints are filed. Within
a file the task links what is close by a spanning forest, not by all pairs, so
a large family of near copies costs as many links as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.flat import blocks
from strata.session import ensure_checkpoint_dir

BITS = 64
SHARED_BLOCKS = 3
SEED = 42


def _fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of every text's word shingles; zero where there is no word."""
    out = np.zeros(len(column), np.uint64)
    for first, _, texts in blocks(column, lower=True):
        for row in range(texts.size):
            words = texts.slice(texts.bounds[row], texts.bounds[row + 1]).split()
            if not words:
                continue
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words])
            starts = [0, *ends[:-1].tolist()]
            last = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
            hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)], ">u8")
            # Chunks bound the memory of the bit matrix for a very long text.
            ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
                       for i in range(0, len(hashes), 65536))
            out[first + row] = np.packbits(2 * ones > len(hashes)).view(">u8")[0]
    return out


def with_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """Replace the text column by `fingerprint`, a 64-bit SimHash held as a long."""
    kept = [c for c in docs.columns if c not in (text, "fingerprint")]
    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string").alias("__text"))

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array(_fingerprints(batch.column(len(kept)), shingle).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], prints], names=[*kept, "fingerprint"])

    return source.mapInArrow(hash_texts, source.drop("__text").schema.add("fingerprint", "long"))


def _block_masks(distance: int) -> list[int]:
    """One mask for each choice of blocks that a close pair may share."""
    edges = np.linspace(0, BITS, distance + SHARED_BLOCKS + 1).astype(int).tolist()
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, SHARED_BLOCKS)]


def _forest(prints: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect all fingerprints reachable in steps of `distance` bits."""
    rest, heads, tails = prints, [], []
    while len(rest) > 1:
        queue, rest = [rest[:1]], rest[1:]
        while queue and len(rest):
            for node in queue.pop():
                close = np.bitwise_count(rest ^ node) <= distance
                if close.any():
                    found, rest = rest[close], rest[~close]
                    heads.append(np.full(len(found), node))
                    tails.append(found)
                    queue.append(found)
    return heads, tails


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all of `prints` (distinct `fingerprint`) within `distance` bits."""
    masks = _block_masks(distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    filed = prints.select("fingerprint", F.posexplode(F.array(*(F.lit(m).cast("long") for m in signed))).alias("choice", "mask"))
    filed = filed.select("fingerprint", F.xxhash64("choice", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("file"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_file, held = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                held_file = np.concatenate([held_file, batch.column(1).to_numpy()])
                held = np.concatenate([held, batch.column(0).to_numpy().view(np.uint64)])
            if not len(held):
                continue
            first = np.flatnonzero(np.concatenate([[True], held_file[1:] != held_file[:-1]]))
            # The last file may go on in the next batch.
            ends = np.append(first[1:], len(held))
            done = len(first) - (batch is not None)
            heads, tails = [], []
            for i in np.flatnonzero(ends[:done] - first[:done] > 1):
                a, b = _forest(held[first[i]:ends[i]], distance)
                heads += a
                tails += b
            keep = first[done] if done < len(first) else len(held)
            held_file, held = held_file[keep:], held[keep:]
            if heads:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x).view(np.int64)) for x in (heads, tails)], names=["a", "b"])

    return (filed.repartition("file").sortWithinPartitions("file").mapInArrow(link, "a long, b long").distinct())


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """One row per document: its id, `text_hash`, `fingerprint`, `component_id` and `first`.

    Documents are linked when their fingerprints differ in at most `distance`
    bits; `component_id` is the smallest id reachable over such links, the
    document's own included. `first` marks the document that stands for its
    component, and rows that repeat it exactly. Texts without words, NULL among
    them, share the fingerprint zero and are linked like any others. Repeated
    rows stay apart; a component has a NULL id only if all its documents do.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    content = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    marked = with_fingerprints(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(content).alias("text_hash"),
                                           content.alias("text")), shingle).checkpoint()
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")
    classes = marked.groupBy("fingerprint").agg(F.min(row).alias("lowest")).checkpoint()
    stars = connected_components(close_links(classes.select("fingerprint"), distance))
    rooted = classes.join(stars, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("lowest").alias("leader"))
    named = rooted.join(lowest, "root").select("fingerprint", "leader")
    return marked.join(named, "fingerprint").select(
        F.col("doc_id").alias(doc_id), "text_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"), row.eqNullSafe(F.col("leader")).alias("first"))


def first_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """`docs` (with `doc_id` and `text`) with one document left of each near-duplicate component."""
    # Both keys are never NULL, so the join and the removal of repeated rows
    # share one shuffle of the texts.
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("__name")
    first = near_duplicates(docs, shingle, distance).filter("first").select(name, F.col("text_hash").alias("__hash"))
    keyed = docs.withColumns({"__name": name, "__hash": F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))})
    kept = keyed.join(first, ["__name", "__hash"], "left_semi").dropDuplicates(["__name", "__hash"])
    return kept.select(*(F.col(f"`{c}`") for c in docs.columns))


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "fingerprint", "component_id")
