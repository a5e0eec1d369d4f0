"""Choosing labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from.

    Folds follow the CRC-32 of the id's decimal text, so that a document stays
    in its fold however the corpus grows. A NULL id is not held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_labels(labels: DataFrame, label: str, learn: Column | None = None, rows: int | None = None) -> DataFrame:
    """One (doc_id, label) row per labelled document, `rows` at most.

    Rows without id or label are left out, and a document labelled twice counts
    as 1 if any of its labels is. The bounded choice follows a hash of the id.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if learn is not None:
        known = known.filter(learn)
    known = known.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    return known if rows is None else known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
