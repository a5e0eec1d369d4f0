"""CSV landing zones, read in batch or as streams.

A landing zone is a folder (or glob) that new CSV files are dropped into, at any
depth. Every
file is parsed by its own header line, so columns are bound by name whatever
their order, and line breaks inside quoted fields stay in the field. Values are
read as text first; ``with_types`` then casts them and keeps what does not fit in
a rescued-data column, so nothing that landed is lost.

One task reads a file from start to end, a batch of records at a time, so files may
be larger than its memory.
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, IntegerType, LongType, ShortType, StringType,
                               StructField, StructType)

from strata.session import list_in_few_tasks
from strata.sources.files import MAX_FILE_AGE, file_stream, read_text_file, write_text_file

RESCUED_COLUMN = "_rescued_data"
# Columns that ingest adds to those of the files.
INGEST_COLUMNS = (RESCUED_COLUMN, "_source_file")
# A record with more than one value does not fit this schema, so Spark keeps its text as it stands in the file.
_RECORDS = "value string, record string"
NEW_COLUMNS = "columns not in the stored schema: "


@dataclass(frozen=True)
class CsvDialect:
    """How landed CSV files are written: header row, separator, quoting, and the
    marker that stands for NULL (so that an empty quoted field stays '')."""

    header: bool = True
    sep: str = ","
    quote: str = '"'
    escape: str = '"'
    null_value: str = "\\N"
    encoding: str = "UTF-8"
    extra: dict = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {
            "header": str(self.header).lower(), "sep": self.sep, "quote": self.quote,
            "escape": self.escape, "recursiveFileLookup": "true", "nullValue": self.null_value, "encoding": self.encoding,
            # keep blanks around values exactly as landed
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        }
        opts.update(self.extra)
        return opts


DEFAULT_DIALECT = CsvDialect()

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def widen_integral(schema: StructType) -> StructType:
    """Inferred whole-number columns become bigint whatever width the sample
    suggested, so a later file with larger numbers still fits."""
    return StructType([
        StructField(f.name, LongType() if isinstance(f.dataType, _INTEGRAL) else f.dataType, True)
        for f in schema.fields])


def apply_hints(schema: StructType, hints: dict[str, DataType] | None) -> StructType:
    """Override the inferred type of named columns (like schema hints)."""
    hints = hints or {}
    return StructType([StructField(f.name, hints.get(f.name, f.dataType), True)
                       for f in schema.fields])


def all_text(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def header_schema(spark: SparkSession, path: str, dialect: CsvDialect = DEFAULT_DIALECT) -> StructType:
    """Column names from one file's header row, every column typed as text."""
    names = spark.read.options(**dialect.options()).csv(path).schema
    return all_text(names)


def infer_schema(spark: SparkSession, path: str, dialect: CsvDialect = DEFAULT_DIALECT,
                 hints: dict[str, DataType] | None = None) -> StructType:
    """Types inferred in one pass over the files, integers widened to bigint,
    then the hinted columns forced to their hinted types."""
    inferred = (spark.read.options(**dialect.options()).option("inferSchema", "true")
                .option("preferDate", "false").csv(path).schema)
    return apply_hints(widen_integral(inferred), hints)


def header_names(spark: SparkSession, path: str, dialect: CsvDialect = DEFAULT_DIALECT) -> list[str]:
    """Every column name of any file at ``path``; the first header's order comes first."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in _by_file(batches):
            found = {json.dumps(_column_names(header, dialect)) for header in files.headers}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], names=["names"])

    records = _lines(_records(spark.read.format("csv"), dialect).load(path), dialect)
    headers = records.mapInArrow(read, "names string").distinct().orderBy("names").collect()
    first = header_schema(spark, path, dialect).names
    return list(dict.fromkeys([*first, *(n for h in headers for n in json.loads(h.names))]))


def _records(reader, dialect: CsvDialect):
    """Let `reader` cut files into records only. Given the line end, it keeps line breaks inside fields,
    and the text behind a quote that is never closed comes whole, up to the next quote that could close it."""
    return reader.schema(_RECORDS).options(**dialect.options() | {
        "header": "false", "unescapedQuoteHandling": "STOP_AT_CLOSING_QUOTE", "multiLine": "true", "lineSep": "\n", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "record"})


def _lines(records: DataFrame, dialect: CsvDialect) -> DataFrame:
    """The path of each record's file, and the record as it stands there.

    Spark keeps no text of a record with a single value, so that is written again.
    """
    value, quote = F.rtrim("value", F.lit("\r")), F.lit(dialect.quote)
    special = (value == "") | value.startswith(dialect.quote) | value.contains(dialect.sep) | value.contains("\n")
    escaped = value if dialect.escape == dialect.quote else F.replace(value, F.lit(dialect.escape), F.lit(2 * dialect.escape))
    quoted = F.concat(quote, F.replace(escaped, quote, F.lit(dialect.escape + dialect.quote)), quote)
    single = F.when(F.col("value").isNull(), dialect.null_value).when(special, quoted).otherwise(value)
    blank = F.col("record").isNull() & F.col("value").eqNullSafe("\r")
    return records.filter(~blank).select(F.col("_metadata.file_path").alias("path"), F.coalesce("record", single).alias("line"))


@dataclass
class _Files:
    """Records of one or more files: the number of each record's file, and the files' paths and header lines."""

    lines: pa.Array
    file: np.ndarray
    paths: list[str]
    headers: list[str]
    goes_on: bool


def _by_file(batches: Iterator[pa.RecordBatch], rest: list[str] | None = None) -> Iterator[_Files]:
    """Take the header lines out of batches of (path, line). What the caller leaves in
    ``rest`` of a batch's last file is put in front of the next batch."""
    rest, path, header = [] if rest is None else rest, None, None
    following = next(batches, None)
    while (batch := following) is not None:
        following = next(batches, None)
        if not len(batch):
            continue
        lines, known = batch.column(1), pc.dictionary_encode(batch.column(0))
        codes, names = known.indices.to_numpy(), known.dictionary.to_pylist()
        starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        paths = [names[c] for c in codes[starts].tolist()]
        begun = paths[0] == path
        headers = [h.removesuffix("\r") for h in lines.take(pa.array(starts)).to_pylist()]
        if begun:
            headers[0] = header
        inside = np.ones(len(lines), bool)
        inside[starts[begun:]] = False
        file = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(lines))))[inside]
        lines = lines.filter(pa.array(inside))
        if rest:
            lines, file = pa.concat_arrays([pa.array(rest, lines.type), lines]), np.concatenate([np.zeros(len(rest), int), file])
            rest.clear()
        path, header = paths[-1], headers[-1]
        yield _Files(lines, file, paths, headers, following is not None and len(following) > 0 and following.column(0)[0].as_py() == path)


def _column_names(header: str, dialect: CsvDialect) -> list[str]:
    """The names in a header line; a repeated one gets its number."""
    names = next(csv.reader(io.StringIO(header, newline=""), delimiter=dialect.sep, quotechar=dialect.quote), [])
    return [n if n not in names[:i] else f"{n} ({names[:i].count(n) + 1})" for i, n in enumerate(names)]


def _record_pattern(n_fields: int, dialect: CsvDialect) -> str:
    """A record of that many fields. Only a quoted field may hold line breaks, and it ends with its quote."""
    sep, quote, escape = (re.escape(c) for c in (dialect.sep, dialect.quote, dialect.escape))
    plain = f"[^{quote}]*" if escape == quote else f"[^{quote}{escape}]*"
    escaped = quote + quote if escape == quote else f"{escape}(?s:.)"
    value = f"(?:{quote}{plain}(?:{escaped}{plain})*{quote}|[^{quote}{sep}\n][^{sep}\n]*|)"
    return rf"{value}(?:{sep}{value}){{{n_fields - 1}}}\r?"


def _recut(records: list[str], valid: list[bool], pattern: str, dialect: CsvDialect, goes_on: bool) -> tuple[list[str], list[str], list[str]]:
    """Good records, damaged lines, and what can't be told before more of the file is there.

    Behind a quote that is never closed, the records of the file are cut wrongly. They
    are read again from there, line by line, until cuts and records agree.
    """
    text, at, known = "\n".join(records), 0, {}
    for record, good in zip(records, valid):
        if good:
            known[at] = record
        at += len(record) + 1
    record = re.compile(rf"(?:{pattern})(?=\n|\Z)")
    good, damaged, at = [], [], 0
    while at < len(text):
        found = known.get(at) or ((m := record.match(text, at)) and m[0])
        if found:
            good.append(found)
        else:
            if goes_on and text.count(dialect.quote, at) % 2:
                return good, damaged, [text[at:]]
            found = text[at:].partition("\n")[0]
            if found.strip("\r"):
                damaged.append(found.removesuffix("\r"))
        at += len(found) + 1
    return good, damaged, []


def _parse(records: pa.Array, names: list[str], dialect: CsvDialect) -> pa.Table:
    """Valid records as columns of text."""
    ended = pc.binary_join_element_wise(records.cast(pa.large_string()), *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
    _, offsets, data = ended.buffers()
    edges = np.frombuffer(offsets, np.int64)[[ended.offset, ended.offset + len(ended)]].tolist()
    own_escape = dialect.escape != dialect.quote
    return arrow_csv.read_csv(
        pa.BufferReader(data.slice(edges[0], edges[1] - edges[0])),
        arrow_csv.ReadOptions(column_names=names, block_size=edges[1] - edges[0] + 1, use_threads=False),
        arrow_csv.ParseOptions(delimiter=dialect.sep, quote_char=dialect.quote, double_quote=not own_escape,
                               escape_char=dialect.escape if own_escape else False, newlines_in_values=True),
        arrow_csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string()),
                                 null_values=[dialect.null_value], strings_can_be_null=True))


def parse_files(records: DataFrame, columns: list[str], dialect: CsvDialect = DEFAULT_DIALECT,
                grow: bool = False) -> DataFrame:
    """Rows of CSV files, cut into records, as text columns bound by name.

    A column that a file lacks is NULL. Values of columns outside ``columns`` go
    to ``_rescued_data`` as a JSON object; with ``grow`` they fail the read
    instead, naming the columns, so that the caller can extend its schema.
    A damaged line (too few or too many fields, or a quote that is never closed)
    becomes a row of its own: all columns are NULL and ``_rescued_data`` is the line.
    ``_source_file`` is the file's name.
    """
    schema = all_text(StructType([StructField(c, StringType()) for c in (*columns, *INGEST_COLUMNS)]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[str] = []
        for files in _by_file(batches, rest):
            sources = pa.array([unquote(path.rsplit("/", 1)[-1]) for path in files.paths], pa.string())
            headers, kind = np.unique(files.headers, return_inverse=True)
            tables = []
            for number, header in enumerate(headers.tolist()):
                names = _column_names(header, dialect)
                extra = [c for c in names if c not in columns]
                if extra and grow:
                    raise ValueError(f"{NEW_COLUMNS}{json.dumps(extra)}")
                mine = np.flatnonzero(kind[files.file] == number)
                lines, file, damaged = _sound(files, mine, _record_pattern(len(names), dialect), dialect, rest)
                if len(lines):
                    table = _parse(lines, names, dialect)
                    lost = _as_json(table.select(extra)) if extra else pa.nulls(len(table), pa.string())
                    parts = [table[c] if c in names else pa.nulls(len(table), pa.string()) for c in columns]
                    tables.append(pa.table([*parts, lost, sources.take(pa.array(file))], names=schema.names))
                if damaged:
                    where, text = zip(*damaged)
                    nothing = [pa.nulls(len(text), pa.string())] * len(columns)
                    tables.append(pa.table([*nothing, pa.array(text), sources.take(pa.array(where))], names=schema.names))
            if tables:
                yield from pa.concat_tables(tables).combine_chunks().to_batches()

    return _lines(records, dialect).mapInArrow(parse, schema)


def _sound(files: _Files, mine: np.ndarray, pattern: str, dialect: CsvDialect,
           rest: list[str]) -> tuple[pa.Array, np.ndarray, list[tuple[int, str]]]:
    """The valid records among those numbered `mine`, their files, and (file, line) of the damaged."""
    lines, file = files.lines.take(pa.array(mine)), files.file[mine]
    valid = pc.match_substring_regex(lines, f"^(?:{pattern})$").to_numpy(zero_copy_only=False)
    if valid.all():
        return lines, file, []
    broken, good, of, damaged = np.unique(file[~valid]), [], [], []
    for number in broken.tolist():
        own = file == number
        goes_on = files.goes_on and number == len(files.paths) - 1
        found, lost, later = _recut(lines.filter(pa.array(own)).to_pylist(), valid[own].tolist(), pattern, dialect, goes_on)
        good += found
        of += [number] * len(found)
        damaged += [(number, line) for line in lost]
        rest += later
    whole = ~np.isin(file, broken)
    return (pa.concat_arrays([lines.filter(pa.array(whole)), pa.array(good, lines.type)]),
            np.concatenate([file[whole], np.array(of, int)]), damaged)


def _as_json(values: pa.Table) -> pa.Array:
    """Each row as a JSON object without its NULLs, or NULL where nothing is left."""
    rows = [{k: v for k, v in row.items() if v is not None} for row in values.to_pylist()]
    return pa.array([json.dumps(row, ensure_ascii=False, separators=(",", ":")) if row else None for row in rows], pa.string())


def with_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast text columns to ``schema``; text that does not fit goes to ``_rescued_data``.

    That column holds a JSON object of column name and text, or NULL where
    everything fits. It is added to what ``df`` has rescued already; damaged lines
    stay as they are.
    """
    typed = {f.name: F.col(f"`{f.name}`").try_cast(f.dataType) for f in schema.fields}
    misfit = [(F.lit(c), F.when(F.col(f"`{c}`").isNotNull() & v.isNull(), F.col(f"`{c}`"))) for c, v in typed.items()]
    lost = F.map_filter(F.create_map(*(x for pair in misfit for x in pair)), lambda _, v: v.isNotNull())
    rescued = F.when(F.size(lost) > 0, F.to_json(lost))
    if RESCUED_COLUMN in df.columns:
        both = F.to_json(F.map_concat(F.from_json(RESCUED_COLUMN, "map<string,string>"), lost))
        rescued = F.when(F.col(RESCUED_COLUMN).isNull(), rescued).otherwise(
            F.when(F.size(lost) > 0, both).otherwise(F.col(RESCUED_COLUMN)))
    return df.select(*(v.alias(c) for c, v in typed.items()), rescued.alias(RESCUED_COLUMN))


def read_csv(spark: SparkSession, path: str, *, infer: bool = True,
             schema: StructType | None = None, dialect: CsvDialect = DEFAULT_DIALECT,
             hints: dict[str, DataType] | None = None) -> DataFrame:
    """Read a landing zone in batch.

    With a ``schema`` the files are read once. Otherwise one more pass finds the
    types of the first file's columns (``hints`` fix single ones) or, without
    ``infer``, the names of all files' columns, which are then text. Text that
    does not fit, and columns that the schema lacks, are in ``_rescued_data``.
    """
    list_in_few_tasks(spark)
    if schema is None:
        schema = infer_schema(spark, path, dialect, hints) if infer else all_text(StructType(
            [StructField(n, StringType()) for n in header_names(spark, path, dialect)]))
    records = _records(spark.read.format("csv"), dialect).load(path)
    return with_types(parse_files(records, schema.names, dialect), schema)


def stored_schema(spark: SparkSession, path: str, schema_file: str,
                  dialect: CsvDialect = DEFAULT_DIALECT) -> StructType:
    """The text columns kept at ``schema_file``; on first use those of a landed file."""
    text = read_text_file(spark, schema_file)
    if text:
        return StructType.fromJson(json.loads(text))
    list_in_few_tasks(spark)
    schema = header_schema(spark, path, dialect)
    if not schema.fields:
        raise ValueError(f"no files to discover a schema from at {path}")
    write_text_file(spark, schema_file, schema.json())
    return schema


def grow_schema(spark: SparkSession, schema_file: str, failure: StreamingQueryException) -> bool:
    """Add the columns that stopped a growing stream to its stored schema.

    False if the stream failed for another reason. Restarted from its
    checkpoint, the stream then takes the files that it could not place.
    """
    found = str(failure).partition(NEW_COLUMNS)[2]
    if not found:
        return False
    added, _ = json.JSONDecoder().raw_decode(found)
    known = StructType.fromJson(json.loads(read_text_file(spark, schema_file) or '{"fields": []}'))
    write_text_file(spark, schema_file, all_text(StructType(
        known.fields + [StructField(c, StringType()) for c in added if c not in known.names])).json())
    return True


def stream_csv(spark: SparkSession, path: str, schema: StructType, *,
               dialect: CsvDialect = DEFAULT_DIALECT, grow: bool = False,
               max_files_per_trigger: int | None = None, max_file_age: str = MAX_FILE_AGE,
               archive: str | None = None) -> DataFrame:
    """Stream each new file of a landing zone once, as text columns bound by name.

    See ``parse_files`` for columns that ``schema`` lacks. With ``archive``,
    finished files move to that folder, which keeps the landing zone small.
    """
    list_in_few_tasks(spark)
    reader = file_stream(_records(spark.readStream.format("csv"), dialect), max_files_per_trigger, max_file_age, archive)
    return parse_files(reader.load(path), schema.names, dialect, grow)
