"""Aggregation helpers that stay distributed.

``top_k_with_ties`` keeps the k largest groups plus any tied with the k-th,
without a global window (which would pull every row into one task): the k-th
value comes from a distributed top-k (each partition keeps k rows and only
those are merged), and one scalar is then used to filter the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kth_largest(df: DataFrame, value: str, k: int):
    """The k-th largest non-NULL value, or None when there are fewer than k."""
    row = (df.select(F.col(value).alias("v")).where(F.col("v").isNotNull())
           .orderBy(F.col("v").desc()).limit(k)
           .agg(F.min("v").alias("cut"), F.count(F.lit(1)).alias("n")).first())
    if row is None or row["n"] < k:
        return None
    return row["cut"]


def top_k_with_ties(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose ``value`` is at least the k-th largest; ties at the cut kept."""
    if k <= 0:
        return df.limit(0)
    cut = kth_largest(df, value, k)
    if cut is None:
        return df
    return df.where(F.col(value) >= F.lit(cut))
