"""Landing zones whose column types nobody declared.

Rows are stored as the text that landed, so nothing is lost when a type changes.
What the values of each column allow is kept next to them, as a set of marks that
only grows: types therefore widen, from whole number to double to text, and the
order in which files land doesn't matter. Readers get every row in the types that
fit all values so far.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.sinks import append_stream_to_path, write_single_file
from strata.sources.csv import DEFAULT_DIALECT, INGEST_COLUMNS, CsvDialect, grow_schema, stored_schema, stream_csv
from strata.sources.files import read_text_file
from strata.sources.json import stream_json_text
from strata.sources.tables import snapshot, stream_path
from strata.streaming.runner import await_caught_up

NOT_WHOLE, NOT_DOUBLE = 1, 2
# Numbers in the form that they are written in again: no blanks, signs or zeros in front.
WHOLE = r"\A(0|-?[1-9][0-9]*)\z"
DECIMAL = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
EXACT_DIGITS = 17
LARGEST_EXACT = 1 << 53


def type_marks(value: Column) -> Column:
    """What a text rules out: being a whole number, being a double. NULL rules out nothing."""
    number = F.when(value.rlike(WHOLE), value.try_cast("long"))
    digits = F.length(F.regexp_replace(F.regexp_replace(value, "[eE].*", ""), "[^0-9]", ""))
    double = F.when(number.isNotNull(), number.between(-LARGEST_EXACT, LARGEST_EXACT)).otherwise(
        value.rlike(DECIMAL) & ~value.rlike(WHOLE) & (digits <= EXACT_DIGITS))
    marks = F.when(number.isNull(), NOT_WHOLE).otherwise(0) + F.when(double, 0).otherwise(NOT_DOUBLE)
    return F.when(value.isNull(), 0).otherwise(marks)


def type_of(marks: int) -> str:
    return "long" if not marks & NOT_WHOLE else "double" if not marks & NOT_DOUBLE else "string"


@dataclass(frozen=True)
class DiscoveredTable:
    """A table below ``root`` that finds its columns and their types in the files that land."""

    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def ingest(self, spark: SparkSession, landing: str, fmt: str = "csv", dialect: CsvDialect = DEFAULT_DIALECT,
               max_files_per_trigger: int | None = None) -> None:
        """Take each new file once, then widen the stored types. ``fmt`` is ``csv`` or ``json`` (one object a line)."""
        while True:
            if fmt == "json":
                rows = stream_json_text(spark, landing, self._p("_columns"), max_files_per_trigger)
            else:
                rows = stream_csv(spark, landing, stored_schema(spark, landing, self._p("_columns"), dialect), dialect=dialect,
                                  grow=True, max_files_per_trigger=max_files_per_trigger)
            try:
                await_caught_up(append_stream_to_path(rows, self._p("rows"), self._p("_checkpoints/rows")))
                break
            except StreamingQueryException as failure:
                if not grow_schema(spark, self._p("_columns"), failure):
                    raise
        self._widen(spark)

    def _widen(self, spark: SparkSession) -> None:
        """Add the marks of new rows to those kept in the stream's state, and store the sum."""
        rows = stream_path(spark, self._p("rows"), snapshot(spark, self._p("rows")).schema)
        values = [F.struct(F.lit(c).alias("name"), type_marks(F.col(f"`{c}`")).alias("marks"))
                  for c in rows.columns if c not in INGEST_COLUMNS]
        marks = rows.select(F.explode(F.array(*values)).alias("column")).groupBy("column.name").agg(F.bit_or("column.marks").alias("marks"))
        store = lambda found, _: write_single_file(found.select(F.to_json(F.struct("name", "marks"))), self._p("_types"), "marks")
        await_caught_up(marks.writeStream.outputMode("complete").option("checkpointLocation", self._p("_checkpoints/types"))
                        .trigger(availableNow=True).foreachBatch(store).start())

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, typed by what has landed so far; damaged lines are left out."""
        found = spark.read.schema("name string, marks int").json(self._p("_types/marks")).collect()  # one row per column
        types = {r.name: type_of(r.marks) for r in found}
        rows = snapshot(spark, self._p("rows")).where(F.col("_rescued_data").isNull())
        return rows.select(*(F.col(f"`{c}`").cast(types.get(c, "string")).alias(c) for c in rows.columns if c not in INGEST_COLUMNS))
