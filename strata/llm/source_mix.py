"""Mix document sources by temperature, within a token budget.

A source that holds the share p of all tokens gets a weight in proportion to
p ** exponent: 1 keeps the corpus as it is, 0 treats all sources alike, and more
than 1 favours large sources. The
exponent is found by narrowing a bracket until the mixture has a wanted entropy,
or until it is as flat as a limit on repetition allows.

The weights become documents by block permutations. Every source is dealt into
blocks of bounded size by a hash; whole passes over a source take all of its
blocks, and the last, partial pass takes blocks in order until the source's
budget is spent, the block on the border document by document. No source is ever
sorted as a whole. Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
# Exponents tried at once: every pass over the sources' totals narrows the
# bracket sixteenfold.
SECTIONS, PASSES = 16, 6
# The bracket doubles until the wanted entropy lies in it, up to this exponent.
LARGEST_EXPONENT = 1024.0
ENTROPY_TOLERANCE = 1e-3
# A table of so many sources is sent to all tasks; a larger one is shuffled.
BROADCAST_SOURCES = 10_000
ADDED = ["n_tokens", "epoch", "block_order", "document_order"]


def _flattest(totals: DataFrame, all_tokens: int, budget: float, max_repeats: float, target_entropy: float | None) -> float:
    """The smallest exponent that repeats no source too often or has at most the entropy."""
    share = F.col("tokens") / F.lit(float(all_tokens))
    largest = totals.agg(F.max(F.log(share))).first()[0] or 0.0

    def fitting(tried: list[float]) -> list[float]:
        # Powers are taken relative to the largest share, so that none vanishes.
        power = F.exp(F.col("exponent") * (F.log(share) - largest))
        sums = totals.withColumn("exponent", F.explode(F.array(*map(F.lit, tried)))).groupBy("exponent").agg(
            F.sum(power).alias("norm"), F.max(power / share).alias("top"), F.sum(power * (F.log(share) - largest)).alias("logs")).collect()
        return [row.exponent for row in sums if (
            budget / all_tokens * row.top / row.norm <= max_repeats if target_entropy is None
            else math.log(row.norm) - row.exponent * row.logs / row.norm <= target_entropy + ENTROPY_TOLERANCE)]

    low, high = 0.0, 1.0
    if target_entropy is not None:
        steps = [2.0 ** i for i in range(int(math.log2(LARGEST_EXPONENT)) + 1)]
        high = min(fitting(steps), default=None)
        if high is None and totals.count():
            raise ValueError(f"no mixture of these sources has an entropy of {target_entropy}")
        low, high = (high or 1.0) / 2 if (high or 1.0) > 1 else 0.0, high or 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        high = min(fitting(tried), default=high)
        low = max([e for e in tried if e < high], default=high)
    return high


def mix_sources(docs: DataFrame, budget: int | None = None, max_repeats: float = MAX_REPEATS,
                target_entropy: float | None = None, seed: int = 0) -> DataFrame:
    """A training mixture of `docs` (with `text` and `source`): one row per use of a document.

    `budget` is the number of tokens wanted (default: as many as `docs` holds);
    words count as tokens, and so does the end of every text. The mixture is as
    even between sources as `max_repeats` passes over any source allow, or has
    `target_entropy` (in nats) if that is given; one that no weights reach is an error. New columns: `n_tokens`;
    `epoch`, the pass over the source; `block_order` and `document_order`, the
    training order to sort by. Every source gets its share of the budget to
    within one document.

    A NULL source is a source of its own; NULL and empty texts count one token.
    Repeated rows are documents of their own. An empty table gives an empty one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    carried = [F.col(f"`{c}`") for c in docs.columns if c not in ADDED]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = docs.select(*carried, (F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")) + 1).cast("long").alias("n_tokens"),
                          F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("__source"))
    totals = counted.groupBy("__source").agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    n_sources, all_tokens = totals.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(1))).first()
    budget = all_tokens if budget is None else budget
    if target_entropy is None and budget > max_repeats * all_tokens:
        raise ValueError(f"{budget} tokens need more than {max_repeats} passes over {all_tokens}")
    exponent = _flattest(totals, all_tokens, budget, max_repeats, target_entropy)

    largest = totals.agg(F.max("tokens")).first()[0] or 1
    power = F.pow(F.col("tokens") / F.lit(float(largest)), F.lit(exponent))
    norm = totals.agg(F.sum(power)).first()[0] or 1.0
    wanted = F.lit(float(budget)) * power / F.lit(norm)
    plan = totals.select("__source", F.floor(wanted / F.col("tokens")).cast("int").alias("__passes"),
                         (wanted % F.col("tokens")).alias("__rest"),
                         F.ceil(F.col("tokens") / BLOCK_TOKENS).alias("__blocks"))
    plan = F.broadcast(plan) if n_sources <= BROADCAST_SOURCES else plan

    order = F.xxhash64(F.lit(seed), *(c for c in ("doc_id", "text") if c in docs.columns))
    dealt = counted.join(plan, "__source").withColumn("__order", order).withColumn(
        "__block", F.pmod(F.xxhash64("__order"), F.col("__blocks")))
    sizes = dealt.groupBy("__source", "__block").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.partitionBy("__source").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__source", "__block", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy("__source", "__block").orderBy("__order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.withColumn("__end", F.sum("n_tokens").over(inside)).join(starts, ["__source", "__block"])
    partial = F.col("__start") + F.col("__end") - F.col("n_tokens") < F.floor("__rest")
    uses = placed.withColumn("__uses", F.col("__passes") + partial.cast("int")).filter("__uses > 0")
    return uses.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("__uses") - 1))).select(
        *carried, "n_tokens", "epoch", F.xxhash64(F.lit(seed), "epoch", "__source", "__block").alias("block_order"),
        F.xxhash64("epoch", "__order").alias("document_order"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mixture of all documents, by id."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")
