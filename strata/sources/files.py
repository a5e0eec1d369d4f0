"""Streams over files, and small metadata documents kept as one-line text folders.

The documents (stored schemas) are written and read through Spark's text source, so the same code works
for local folders and object stores named by URI.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# How long, counted back from the newest file seen, a stream still takes new
# files by their date. Sources may deliver old files late, so the default leaves
# none out; Spark remembers the names of all files within this span.
MAX_FILE_AGE = "36500d"


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Content of a text document written by ``write_text_file``, or None."""
    try:
        rows = spark.read.option("wholetext", "true").text(path).collect()
    except AnalysisException:
        return None
    return "".join(r[0] for r in rows) if rows else None


def write_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a small text document as a single part file, replacing an older one."""
    (spark.createDataFrame([(content,)], "value string").coalesce(1)
     .write.mode("overwrite").text(path))


def file_stream(reader, max_files_per_trigger: int | None = None, max_file_age: str = MAX_FILE_AGE,
                archive: str | None = None):
    """Options shared by all streams over files."""
    reader = reader.option("maxFileAge", max_file_age).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    return reader
