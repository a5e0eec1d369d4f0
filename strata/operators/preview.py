"""Bounded previews of tables and streams.

A batch preview is an unordered ``limit``. A stream cannot be shown directly,
so the stream preview runs an available-now query into an in-memory sink that
stops by itself once the landed data is processed, then keeps ``n`` rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def limit_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """At most ``n`` rows; which ones is unspecified without an ordering."""
    return df.limit(n)


def stream_preview(stream: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` rows of a stream, read once and bounded.

    The query reads what is available now, keeps ``n`` rows and ends; it starts
    no long-running query. The rows land in a uniquely named in-memory table.
    """
    spark = stream.sparkSession
    name = f"preview_{uuid.uuid4().hex}"
    query = (stream.limit(n).writeStream.format("memory").queryName(name)
             .outputMode("append").trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    return spark.table(name).limit(n)
