"""Lookup joins of a large fact table against a dimension.

Two costs dominate such a join at scale: shuffling the fact table, and one hot
key (say a single account with a third of all lines) landing in one task.

* A dimension whose size is measured to be under a bound is broadcast, so the
  fact table is never shuffled.
* Otherwise the join is a shuffle join with hot keys salted: keys holding more
  than ``hot_key_rows`` fact rows are found with a pre-aggregated count, their
  fact rows are spread over ``salt_buckets`` sub-keys and their dimension rows
  are copied once per sub-key. Every fact row still meets exactly the
  dimension rows it would meet without salting, so inner and left joins keep
  their meaning.

NULL keys match nothing, so a left join spreads them like hot keys. Streaming
fact tables cannot be counted beforehand; with a large dimension, all their keys
are spread over a few sub-keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_HOT_KEY_ROWS = 1_000_000
DEFAULT_SALT_BUCKETS = 64
STREAM_SALT_BUCKETS = 8
_SALT = "__salt"
_KEY = "__join_key"
_HOT = "__hot"


def measured_bytes(df: DataFrame) -> int:
    """Size of the rows of ``df``: fixed widths, and the texts as long as they are."""
    texts = [c for c, t in df.dtypes if t in ("string", "binary")]
    text_bytes = sum((F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c in texts), F.lit(0))
    rows, total = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(text_bytes), F.lit(0))).first()
    return total + rows * (16 + 8 * len(df.columns))


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` is measured to fit in ``max_bytes``, in one aggregate pass."""
    return measured_bytes(df) <= max_bytes


def lookup_join(facts: DataFrame, dim: DataFrame, fact_key: Column, dim_key: Column,
                how: str = "inner", *, max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
                hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
                salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Join every fact row to each dimension row with an equal key.

    ``how`` is ``inner`` or ``left``. NULL keys never match. The key columns are
    expressions, evaluated once per side; the result carries all columns of
    both inputs (the dimension's key expression is not added).
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    keyed_dim = dim.withColumn(_KEY, dim_key)
    if fits_broadcast(keyed_dim, max_broadcast_bytes):
        joined = facts.join(F.broadcast(keyed_dim), fact_key == keyed_dim[_KEY], how)
        return joined.drop(_KEY)
    if facts.isStreaming:
        return _salted_join(facts, keyed_dim, fact_key, how, None, STREAM_SALT_BUCKETS)
    return _salted_join(facts, keyed_dim, fact_key, how, hot_key_rows, salt_buckets)


def _salted_join(facts: DataFrame, keyed_dim: DataFrame, fact_key: Column, how: str,
                 hot_key_rows: int | None, salt_buckets: int) -> DataFrame:
    """Shuffle join with the rows of hot keys (all keys, without ``hot_key_rows``) spread."""
    fk = F.col(_KEY + "_f")
    salted_facts, salted_dim = facts.withColumn(_KEY + "_f", fact_key), keyed_dim
    if hot_key_rows is None:
        salted_facts, salted_dim = (df.withColumn(_HOT, F.lit(True)) for df in (salted_facts, salted_dim))
    else:
        # Counted with partial sums per task, once, and stored for both sides.
        # At most rows / hot_key_rows keys are hot.
        ensure_checkpoint_dir(facts.sparkSession)
        hot = (salted_facts.where(fk.isNotNull()).groupBy(fk.alias(_KEY)).count()
               .where(F.col("count") > hot_key_rows).select(_KEY, F.lit(True).alias(_HOT)).checkpoint())
        hot = F.broadcast(hot) if fits_broadcast(hot) else hot
        salted_facts = salted_facts.join(hot, fk == hot[_KEY], "left").drop(_KEY)
        salted_dim = salted_dim.join(hot, _KEY, "left")
    # A row's bucket comes from a hash of all its values, so recomputing a lost
    # partition assigns every row the same bucket again.
    bucket = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in facts.columns]), F.lit(salt_buckets))
    salted_facts = salted_facts.withColumn(
        _SALT, F.when(F.col(_HOT) | fk.isNull(), bucket).otherwise(F.lit(0))).drop(_HOT)
    salted_dim = salted_dim.withColumn(_SALT, F.explode(
        F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0))))).drop(_HOT)
    cond = (salted_facts[_KEY + "_f"] == salted_dim[_KEY]) & (
        salted_facts[_SALT] == salted_dim[_SALT])
    # Spark's estimate leaves out the copies and how well files are compressed; by it, a
    # dimension measured as too large would still be collected and broadcast.
    return salted_facts.join(salted_dim.hint("merge"), cond, how).drop(_KEY + "_f", _KEY, _SALT)


def anti_lookup(facts: DataFrame, dim: DataFrame, fact_key: Column, dim_key: Column, *,
                max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Fact rows whose key equals no dimension key (a NULL key never matches).

    Only the distinct dimension keys take part, so repeated dimension rows
    cannot multiply anything; they are broadcast when their count is bounded.
    """
    keys = dim.select(dim_key.alias(_KEY)).where(F.col(_KEY).isNotNull()).distinct()
    if fits_broadcast(keys, max_broadcast_bytes):
        keys = F.broadcast(keys)
    return facts.join(keys, fact_key == keys[_KEY], "left_anti")
