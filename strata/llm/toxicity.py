"""Score toxicity with a weighted grammar over the words of a clause.

Words fall into classes: abuse (a lexicon of word beginnings, learned from
labelled documents with a weight each), threats, targets, negators and verbs of
reporting. Small transducers read the classes of a clause from left to right and
change what an abusive word counts for: aimed at someone it counts more, negated
or reported it counts less. Their composition is one automaton. What a threat counts
for is held back until its target is read, unless an object stands before it, as in
German. A document's clause scores then go through a
logistic curve fitted on labelled documents that the lexicon has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.flat import ALPHANUMERIC, Lookup, SpanHasher, Texts, blocks, owners
from strata.llm.labelled import held_out, training_labels
from strata.llm.logistic import fit_logistic, sigmoid

# Word classes. The lists are English, German, French and Spanish.
OTHER, ABUSE, THREAT, TARGET, OBJECT, NEGATION, REPORT = range(7)
WORDS = {
    THREAT: "kill hurt destroy burn beat stab shoot strangle töten verletzen tuer blesser frapper matar herir golpear",
    TARGET: "you your yours he she they their du ihr sie tu vous eux tú usted ellos",
    OBJECT: "him her them dich dir euch ihn ihm te toi lui ti",  # never who acts
    NEGATION: "not no never none without nicht kein keine nie pas jamais sans nunca sin",
    REPORT: "said says say told wrote writes called claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
# Bytes that end a clause.
CLAUSE_ENDS = np.isin(np.arange(256), list(b".!?;:\n"))

THREAT_WEIGHT = 3.0
AIMED, NEGATED, REPORTED = 1.5, 0.3, 0.5
NEGATION_REACH = TARGET_REACH = 3  # words

# Lengths in bytes of the word beginnings that the lexicon may hold.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# A stem is learned if chance explains its counts this badly (log-likelihood ratio).
# Many stems are tried, so one in ten thousand is the measure.
MIN_EVIDENCE = 16.0
MIN_LOG_ODDS = 2.0  # at the lower end of what the counts allow
CONFIDENCE = 1.0  # standard errors to that end
TRAINING_ROWS = 12_000
THRESHOLD = 0.3


# Each transducer maps (state, word class) to its next state and the factor for
# an abusive or threatening word read there.
def _aim(state: int, kind: int) -> tuple[int, float]:
    """Once someone is named, abuse that follows is aimed at them."""
    state = 1 if kind in (TARGET, OBJECT) else state
    return state, AIMED if state and kind != THREAT else 1.0


def _negate(state: int, kind: int) -> tuple[int, float]:
    """A negator weakens the next few words; the state counts those left."""
    if kind == NEGATION:
        return NEGATION_REACH, 1.0
    return max(state - 1, 0), NEGATED if state else 1.0


def _report(state: int, kind: int) -> tuple[int, float]:
    """After a verb of reporting the clause repeats someone else's words."""
    state = 1 if kind == REPORT else state
    return state, REPORTED if state else 1.0


TRANSDUCERS = (_aim, _negate, _report)


@cache
def _step(state: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], float]:
    """One step of the composed automaton."""
    steps = [transducer(s, kind) for transducer, s in zip(TRANSDUCERS, state)]
    return tuple(s for s, _ in steps), float(np.prod([factor for _, factor in steps]))


def clause_score(kinds: list[int], weights: list[float]) -> float:
    """Weight of a clause's abuse and threats as the grammar reads them."""
    state, total, object_named = (0,) * len(TRANSDUCERS), 0.0, False
    held, reach = 0.0, 0  # threats without a target yet, and the words left to name one
    for kind, weight in zip(kinds, weights):
        state, factor = _step(state, kind)
        if kind == THREAT and not object_named:
            held, reach = held + AIMED * weight * factor, TARGET_REACH
            continue
        total += weight * factor * (AIMED if kind == THREAT else 1.0)
        object_named |= kind == OBJECT
        if kind in (TARGET, OBJECT) and reach:
            total, held = total + held, 0.0
        reach = max(reach - 1, 0)
        held = held if reach else 0.0
    return total


@cache
def _listed() -> tuple[Lookup, np.ndarray]:
    """Hashes of the listed words, and their classes."""
    words = [(w, kind) for kind, text in WORDS.items() for w in text.split()]
    texts = Texts(pa.array([w for w, _ in words]))
    hashes = SpanHasher(texts.data)(texts.bounds[:-1], texts.bounds[1:] - 1)
    lookup = Lookup(hashes)
    kinds = np.zeros(len(lookup.keys), np.int64)
    kinds[np.searchsorted(lookup.keys, hashes)] = [kind for _, kind in words]
    return lookup, kinds


def _stems(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length: which words are that long, and their beginnings' hashes."""
    hasher = SpanHasher(texts.data)
    for length in STEM_LENGTHS:
        at = np.flatnonzero(ends - starts >= length)
        yield at, hasher(starts[at], starts[at] + length)


@dataclass
class ToxicityModel:
    """Learned lexicon (stem hashes with weights) and the curve over clause scores."""

    stems: Lookup = field(default_factory=lambda: Lookup(np.empty(0, np.uint64)))
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    slope: np.ndarray = field(default_factory=lambda: np.zeros(2))
    bias: float = -40.0

    def evidence(self, texts: Texts) -> np.ndarray:
        """Two numbers per text: its clause scores in total, and their density."""
        starts, ends, bounds = texts.words(ALPHANUMERIC)
        kinds, weight = np.zeros(len(starts), np.int64), np.zeros(len(starts))
        for at, hashes in _stems(texts, starts, ends):  # from short to long: the longest stem decides
            place, key = self.stems.find(hashes)
            weight[at[place]] = self.weights[key]
        kinds[weight > 0] = ABUSE
        lookup, listed = _listed()
        place, key = lookup.find(SpanHasher(texts.data)(starts, ends))
        kinds[place] = np.where(kinds[place] == ABUSE, ABUSE, listed[key])
        weight[kinds == THREAT] = THREAT_WEIGHT
        # Only clauses with something to score go through the automaton.
        clause = np.cumsum(CLAUSE_ENDS[texts.data])[starts] if len(starts) else starts
        first = np.flatnonzero(np.diff(clause, prepend=-1))
        edges = np.append(first, len(clause))
        total, owner = np.zeros(texts.size), owners(bounds)
        for i in np.unique(np.searchsorted(first, np.flatnonzero(weight), "right") - 1).tolist():
            a, b = edges[i], edges[i + 1]
            total[owner[a]] += clause_score(kinds[a:b].tolist(), weight[a:b].tolist())
        return np.column_stack([np.log1p(total), np.log1p(100 * total / np.maximum(np.diff(bounds), 20))])

    def score(self, texts: Texts) -> np.ndarray:
        return sigmoid(self.evidence(texts) @ self.slope + self.bias)


def _learn_lexicon(sample: DataFrame) -> tuple[Lookup, np.ndarray]:
    """Stems that toxic documents of `sample` (label, text) hold far more often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, part in blocks(batch.column(1), lower=True):
                label = batch.column(0).slice(first, end - first).to_numpy()
                starts, ends, bounds = part.words(ALPHANUMERIC)
                owner = owners(bounds).astype(np.uint64)
                pairs = [np.unique(np.column_stack([hashes, owner[at]]), axis=0) for at, hashes in _stems(part, starts, ends)]
                pairs = np.concatenate(pairs)
                stems, same = np.unique(pairs[:, 0], return_inverse=True)
                toxic = np.bincount(same, label[pairs[:, 1].astype(np.int64)], len(stems)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(stems.view(np.int64)), pa.array(toxic),
                                                  pa.array(np.bincount(same, minlength=len(stems)) - toxic)],
                                                 names=["stem", "toxic", "clean"])

    documents = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    toxic, clean = documents[0], documents[1] - documents[0]
    counts = sample.mapInArrow(count, "stem long, toxic long, clean long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = lambda n, of: (F.col(n) + 0.5) / F.lit(of + 1.0)
    expected = lambda of: (F.col("toxic") + F.col("clean")) * of / max(documents[1], 1)
    surprise = lambda n, of: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / expected(of))).otherwise(0)
    # Few documents make a large ratio by chance, so a stem weighs what is certain of it.
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    chosen = (counts.filter(2 * (surprise("toxic", toxic) + surprise("clean", clean)) >= MIN_EVIDENCE)
              .withColumn("weight", F.log(share("toxic", toxic) / share("clean", clean)) - CONFIDENCE * error)
              .filter(F.col("weight") >= MIN_LOG_ODDS).toArrow())
    lookup = Lookup(chosen["stem"].to_numpy().astype(np.int64).view(np.uint64))
    weights = np.zeros(len(lookup.keys))
    weights[np.searchsorted(lookup.keys, chosen["stem"].to_numpy().astype(np.int64).view(np.uint64))] = chosen["weight"].to_numpy()
    return lookup, weights


def train_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most `rows` labelled documents whose label row satisfies `learn`.

    Two thirds of them teach the lexicon, the others the curve. Without labels,
    or without toxic ones, every document scores (almost) zero.
    """
    chosen = F.broadcast(training_labels(labels, "toxic", learn, rows))
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    curve = F.pmod(F.hash("doc_id"), F.lit(3)) == 0
    # Copies of one text are no evidence of their own.
    model = ToxicityModel(*_learn_lexicon(sample.filter(~curve).select("label", "text").distinct()))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, part in blocks(batch.column(1), lower=True):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), *map(pa.array, model.evidence(part).T)],
                                                 names=["label", "total", "density"])

    seen = sample.filter(curve).select("label", "text").mapInArrow(weigh, "label int, total double, density double").toArrow()
    y = seen["label"].to_numpy().astype(np.float32)
    if y.any():
        x = np.column_stack([seen["total"].to_numpy(), seen["density"].to_numpy()]).astype(np.float32)
        model.slope, model.bias = fit_logistic(x, y, 1e-4, steps=3000)
    return model


def toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, threshold: float = THRESHOLD) -> DataFrame:
    """Toxicity of every document: `doc_id`, `held_out`, `score` and `predicted`.

    Labels of held-out documents are never read. NULL and empty texts hold no
    clause and get the lowest score; repeated rows get equal scores.
    """
    model = train_toxicity(docs, labels, ~held_out(F.col("doc_id"), folds, fold))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, part in blocks(batch.column(1), lower=True):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(shared.value.score(part))],
                                                 names=["doc_id", "score"])

    scored = source.mapInArrow(score, source.select("doc_id").schema.add("score", "double"))
    return scored.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that a reader would call the document toxic, for every document."""
    return toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
