"""Reading tables: raw Parquet inputs, catalog tables, and path tables that
streams append to (read as committed snapshots or as streams)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.files import file_stream


def raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A raw input table stored as ``<raw_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A snapshot of a catalog table."""
    return spark.table(name)


def snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Committed rows of a path table a stream writes to.

    A file-sink folder is read through its commit log, so files of failed or
    unfinished batches are not visible. Files written before a column was added
    give NULL there.
    """
    return spark.read.format(fmt).option("mergeSchema", "true").load(path)


def stream_path(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows appended to a path table."""
    return file_stream(spark.readStream.format(fmt).schema(schema), max_files_per_trigger).load(path)
