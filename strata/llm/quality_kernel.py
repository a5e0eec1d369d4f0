"""Score document quality with a kernel method over document statistics.

Random Fourier features turn a Gaussian kernel into an ordinary linear model:
every document becomes a short vector of cosines of its standardised
statistics. Each partition sums its part of the normal equations, Spark adds the
parts up, and only the finished matrix reaches the driver for the ridge solution.
Isotonic calibration, from counts per score bin, makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.flat import blocks
from strata.llm.labelled import held_out, training_labels
from strata.llm.measures import text_measures
from strata.session import ensure_checkpoint_dir

FEATURES = 128
BANDWIDTH = 3.0
RIDGE = 1e-4
BINS = 1000
THRESHOLD = 0.3
STATISTICS = ["length", "word_length", "symbols", "digits", "capitals", "stops", "repeats", "distinct", "copied_lines",
              "line_length"]


def _statistics(measures: dict[str, np.ndarray]) -> np.ndarray:
    """Bounded, size-free statistics, one row per text and one column per name."""
    words, chars = np.maximum(measures["n_words"], 1), np.maximum(measures["word_chars"], 1)
    m = {k: v.astype(np.float64) for k, v in measures.items()}
    return np.column_stack([
        np.log1p(m["n_words"]), np.log1p(m["word_chars"] / words), m["n_symbols"] / chars, m["n_digits"] / chars,
        m["n_capitals"] / chars, m["n_stops"] / words, m["n_repeat_words"] / words, m["n_distinct_words"] / words,
        m["n_dup_lines"] / m["n_lines"], np.log1p(m["n_words"] / m["n_lines"])])


def document_statistics(docs: DataFrame) -> DataFrame:
    """`doc_id` and the named statistics of every row of `docs` (doc_id, text)."""
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = source.select("doc_id").schema
    for name in STATISTICS:
        schema = schema.add(name, "double")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, part in blocks(batch.column(1)):
                columns = _statistics(text_measures(part)).T
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), *map(pa.array, columns)],
                                                 names=["doc_id", *STATISTICS])

    return source.mapInArrow(measure, schema)


@dataclass
class KernelModel:
    """Ridge regression over random Fourier features, then a monotone step table."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Cosine features, the same directions on every machine, and a constant."""
        random = np.random.default_rng(7)
        directions = random.normal(size=(len(STATISTICS), FEATURES)) / BANDWIDTH
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        # Statistics far outside the training range say no more than its edge.
        standard = np.clip((statistics - self.mean) / self.spread, -5, 5)
        return np.hstack([np.cos(standard @ directions + phases) * np.sqrt(2 / FEATURES), np.ones((len(standard), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, 0, 1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.edges, self.levels)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy() for c in STATISTICS])


def _normal_equations(labelled: DataFrame, model: KernelModel) -> tuple[np.ndarray, np.ndarray]:
    """Z'Z and Z'y over all labelled rows, summed by Spark cell by cell."""
    size = FEATURES + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = model.features(_matrix(batch))
            total += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "part"])

    cells = labelled.mapInArrow(partial, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    both = np.zeros(size * (size + 1))
    both[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    both = both.reshape(size, size + 1)
    return both[:, :-1], both[:, -1]


def _monotone(good: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Best rising step function through the shares good / total (pool adjacent violators)."""
    pools: list[list[float]] = []
    for g, n in zip(good.tolist(), total.tolist()):
        pools.append([g, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(k), g / n) for g, n, k in pools])


def train_kernel_model(statistics: DataFrame, labels: DataFrame, label: str, learn: Column) -> KernelModel:
    """Learn from every labelled row of `statistics` whose label row satisfies `learn`.

    Without labelled rows the model scores every document zero.
    """
    labelled = statistics.join(training_labels(labels, label, learn), "doc_id")
    moments = labelled.agg(F.count("*"), *(f(c) for f in (F.avg, F.stddev_pop) for c in STATISTICS)).first()
    n = len(STATISTICS)
    if not moments[0]:
        return KernelModel(np.zeros(n), np.ones(n), np.zeros(FEATURES + 1), np.array([0.0, 1.0]), np.zeros(2))
    model = KernelModel(np.array(moments[1:n + 1]), np.maximum(np.array(moments[n + 1:]), 1e-6),
                        np.zeros(FEATURES + 1), np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    square, right = _normal_equations(labelled, model)
    model.weights = np.linalg.solve(square + RIDGE * moments[0] * np.eye(len(right)), right)

    def bin_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.rint(model.raw(_matrix(batch)) * BINS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column("label")], names=["bin", "label"])

    counts = (labelled.mapInArrow(bin_scores, "bin long, label int").groupBy("bin")
              .agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("bin").toArrow())
    model.edges = counts["bin"].to_numpy() / BINS
    model.levels = _monotone(counts["good"].to_numpy(), counts["n"].to_numpy())
    return model


def score_documents(statistics: DataFrame, model: KernelModel) -> DataFrame:
    """`doc_id` and `score`, the probability of label 1, for every row of `statistics`."""
    shared = statistics.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(_matrix(batch)))],
                                             names=["doc_id", "score"])

    return statistics.mapInArrow(score, statistics.select("doc_id").schema.add("score", "double"))


def kernel_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, threshold: float = THRESHOLD) -> DataFrame:
    """Quality of every document: `doc_id`, `held_out`, `score` and `predicted`.

    Labels of held-out documents are never read. NULL and empty texts are scored
    like any other, from statistics that are all zero; repeated rows get equal
    scores.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # A few numbers per document, read by every step below.
    statistics = document_statistics(docs).checkpoint()
    model = train_kernel_model(statistics, labels, "quality", ~held_out(F.col("doc_id"), folds, fold))
    scored = score_documents(statistics, model)
    return scored.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of good quality for every document."""
    return kernel_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
