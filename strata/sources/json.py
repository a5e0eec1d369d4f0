"""JSON-lines landing zones read as streams."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import list_in_few_tasks
from strata.sources.csv import NEW_COLUMNS
from strata.sources.files import MAX_FILE_AGE, file_stream, read_text_file


def stream_json(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None, max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Stream each new JSON-lines file once, bound to ``schema``."""
    list_in_few_tasks(spark)
    return file_stream(spark.readStream.schema(schema), max_files_per_trigger, max_file_age).json(path)


def stream_json_text(spark: SparkSession, path: str, schema_file: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream each new JSON-lines file once, every field as the text that stands there.

    The fields are those stored at ``schema_file``. One that it lacks stops the
    stream, and ``csv.grow_schema`` adds it; without a stored schema, all do. A line
    that is no JSON object is kept in ``_rescued_data``.
    """
    list_in_few_tasks(spark)
    known = json.loads(read_text_file(spark, schema_file) or '{"fields": []}')["fields"]
    names = [f["name"] for f in known]
    lines = file_stream(spark.readStream, max_files_per_trigger).text(path)
    fields = F.from_json("value", "map<string,string>")
    new = F.array_except(F.map_keys("fields"), F.array(*map(F.lit, names)).cast("array<string>"))
    message = F.concat(F.lit(NEW_COLUMNS), F.to_json(new))
    read = lines.where(F.trim("value") != "").select(
        "value", fields.alias("fields"), F.element_at(F.split("_metadata.file_path", "/"), -1).alias("_source_file"))
    checked = read.withColumn("fields", F.when(F.size(new) > 0, F.raise_error(message)).otherwise(F.col("fields")))
    return checked.select(*(F.element_at("fields", n).alias(n) for n in names),
                          F.when(F.col("fields").isNull(), F.col("value")).alias("_rescued_data"), "_source_file")
