"""Keep or reject documents by plain rules and a learned verdict on their wording.

The rules look at length and repetition. The verdict comes from a logistic
regression over hashed character and word n-grams: character triples see markup
and shouting, words see vocabulary, and differences between neighbouring words
see stuttering, since a repeated word has the difference zero. Its scores are
calibrated to probabilities on rows that the regression did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.flat import SpanHasher, Texts, blocks, mix, owners
from strata.llm.labelled import training_labels
from strata.llm.logistic import fit_logistic, sigmoid
from strata.llm.measures import text_measures

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5
# Labelled documents to learn from, chosen by a hash of their ids.
TRAINING_ROWS = 4000
BUCKETS = 1024  # for each of the three kinds of n-grams
RESULTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def ngram_features(texts: Texts) -> np.ndarray:
    """One row per text: roots of the shares of hashed n-grams, three blocks of BUCKETS."""
    rows = texts.size
    width = np.uint64(BUCKETS)
    count = lambda row, hashes: np.bincount(
        row * BUCKETS + (hashes % width).astype(np.int64), minlength=rows * BUCKETS).reshape(rows, BUCKETS)
    data = texts.data.astype(np.uint32)
    triples = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    row = owners(texts.bounds)
    inside = row[:-2] == row[2:]
    scattered = (triples[inside] * np.uint32(0x9E3779B1)) >> np.uint32(16)
    starts, ends, bounds = texts.words()
    words, owner = SpanHasher(texts.data)(starts, ends), owners(bounds)
    follows = owner[1:] == owner[:-1]
    steps = mix(words[1:] - words[:-1])[follows]
    parts = [count(row[:-2][inside], scattered.astype(np.uint64)), count(owner, words), count(owner[1:][follows], steps)]
    return np.hstack([np.sqrt(p / np.maximum(p.sum(axis=1, keepdims=True), 1)) for p in parts]).astype(np.float32)


@dataclass
class NgramModel:
    """Probability of good quality: sigmoid(scale * (features @ weights + bias) + shift)."""

    weights: np.ndarray
    bias: float = 0.0
    scale: float = 1.0
    shift: float = 0.0

    def probability(self, texts: Texts) -> np.ndarray:
        return sigmoid(self.scale * (ngram_features(texts) @ self.weights + self.bias) + self.shift)


def train_ngram_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, label: str = "quality") -> NgramModel:
    """Learn from at most `rows` labelled documents.

    Without any labelled document, or with labels of one kind only, the model
    gives every text the share of ones among the labels (one if there is none).
    """
    chosen = F.broadcast(training_labels(labels, label, rows=rows))
    source = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").select("label", "text")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, part in blocks(batch.column(1)):
                rows = [r.tobytes() for r in ngram_features(part).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(rows, pa.binary())],
                                                 names=["label", "features"])

    found = source.mapInArrow(featurize, "label int, features binary").toArrow()
    y = found["label"].to_numpy().astype(np.float32)
    if len(y) == 0 or y.min() == y.max():
        return NgramModel(np.zeros(3 * BUCKETS, np.float32), 40.0 if len(y) == 0 or y[0] else -40.0)
    x = np.frombuffer(b"".join(found["features"].to_pylist()), np.float16).reshape(len(y), -1).astype(np.float32)
    order = np.lexsort((x[:, :64].sum(axis=1), y))  # spread both kinds over the two parts
    x, y = x[order], y[order]
    check = np.arange(len(y)) % 4 == 3
    weights, bias = fit_logistic(x[~check], y[~check], 1e-5)
    scale, shift = fit_logistic((x[check] @ weights + bias)[:, None] / 4, y[check], 1e-3)
    return NgramModel(weights, bias, float(scale[0]) / 4, shift)


def judge_quality(docs: DataFrame, model: NgramModel, min_probability: float = MIN_PROBABILITY,
                  text: str = "text", with_text: bool = True) -> DataFrame:
    """`docs` (without its text, if so asked) with text measures, `base_failed`, `quality` (a probability) and `kept`.

    A document fails the base rules below MIN_WORDS words or when more than
    MAX_REPEATED_PERCENT percent of them stand in repeated three-word windows;
    it is kept if it passes and its probability reaches `min_probability`. NULL
    and empty texts have no words and fail. Repeated rows are judged one by one;
    columns of `docs` named like a result are replaced.
    """
    added = [*RESULTS, "quality"]
    others = [c for c in docs.columns if c not in (text, *added, "base_failed", "kept")]
    source = docs.select(*(F.col(f"`{c}`") for c in others), F.col(f"`{text}`").cast("string").alias(text))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    carried = source.columns if with_text else others
    schema = source.select(*(F.col(f"`{c}`") for c in carried)).schema
    for name in RESULTS:
        schema = schema.add(name, "long")
    schema = schema.add("quality", "double")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, part in blocks(batch.column(len(others))):
                found = text_measures(part) | {"quality": shared.value.probability(part).astype(np.float64)}
                yield pa.RecordBatch.from_arrays([*(c.slice(first, end - first) for c in batch.columns[:len(carried)]),
                                                  *(pa.array(found[c]) for c in added)], names=[*carried, *added])

    judged = source.mapInArrow(judge, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= min_probability))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train_ngram_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(docs, model, with_text=False)
