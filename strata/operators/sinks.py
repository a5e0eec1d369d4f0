"""Writing tables: named batch tables, fully replaced live tables, streaming
appends, file manifests and CSV exports.

Every table is stored at an explicit location below a caller-given root, so a
cluster writes to shared storage and a catalog that forgets a table never
loses its files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class Namespace:
    """A target database and the root folder its tables are stored under.

    Flows name tables by their short name; the namespace turns that into a
    qualified catalog name and a storage location, so the same flow can be
    published into a development or a production database.
    """

    database: str
    root: str
    fmt: str = "parquet"

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def location(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.database}/{table}"

    def checkpoint(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{self.database}/{table}"

    def schema_location(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/_schemas/{self.database}/{table}"

    def create(self, spark: SparkSession) -> "Namespace":
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        return self


class TableExists(RuntimeError):
    pass


def save_table(df: DataFrame, ns: Namespace, table: str, mode: str = "errorifexists",
               comment: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Store ``df`` as a named table; by default fail if it already exists.

    ``mode`` is one of Spark's save modes (``errorifexists``, ``overwrite``,
    ``append``, ``ignore``). Returns the stored table.
    """
    spark = df.sparkSession
    name = ns.name(table)
    if mode in ("error", "errorifexists") and spark.catalog.tableExists(name):
        raise TableExists(f"table {name} already exists; ask to replace it")
    (df.write.format(ns.fmt).mode(mode).option("path", ns.location(table)).saveAsTable(name))
    set_table_metadata(spark, name, comment, properties)
    return spark.table(name)


def replace_table(df: DataFrame, ns: Namespace, table: str, comment: str | None = None,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Set a table to the full current result of its query (a live table).

    An overwrite erases table metadata, so the comment is applied again.
    """
    return save_table(df, ns, table, mode="overwrite", comment=comment, properties=properties)


def swap_table(df: DataFrame, ns: Namespace, table: str, comment: str | None = None) -> DataFrame:
    """Set a table to ``df``, which may read the table itself.

    The rows go to a new folder, and only then does the catalog point the table
    there. A run that fails leaves the table as it was, and running queries keep
    the files they read. Folders of earlier versions stay until they are cleared.
    """
    spark, name = df.sparkSession, ns.name(table)
    folder = f"{ns.location(table)}/version-{uuid.uuid4().hex}"
    df.write.format(ns.fmt).save(folder)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_string(folder)}")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=folder, source=ns.fmt, schema=df.schema)
    set_table_metadata(spark, name, comment)
    return spark.table(name)


def table_version(spark: SparkSession, name: str) -> str:
    """The folder name of what ``swap_table`` stored last."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return described["data_type"].rstrip("/").rsplit("/", 1)[-1]


def set_table_metadata(spark: SparkSession, name: str, comment: str | None,
                       properties: dict[str, str] | None = None) -> None:
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {name} IS {_sql_string(comment)}")
    if properties:
        pairs = ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({pairs})")


def table_comment(spark: SparkSession, name: str) -> str | None:
    return spark.catalog.getTable(name).description


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def append_stream_to_table(df: DataFrame, ns: Namespace, table: str, *,
                           available_now: bool = True, processing_time: str | None = None,
                           query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a named table, with its own checkpoint.

    ``available_now`` processes everything that has landed and stops (one
    refresh); otherwise the query keeps running, triggered every
    ``processing_time`` or as soon as the previous batch ends.
    """
    writer = (df.writeStream.format(ns.fmt).outputMode("append")
              .option("checkpointLocation", ns.checkpoint(table))
              .option("path", ns.location(table)))
    if query_name:
        writer = writer.queryName(query_name)
    writer = _trigger(writer, available_now, processing_time)
    return writer.toTable(ns.name(table))


def append_stream_to_path(df: DataFrame, path: str, checkpoint: str, *, fmt: str = "parquet",
                          available_now: bool = True, processing_time: str | None = None,
                          query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a path table through Spark's file sink.

    The sink commits each batch in its ``_spark_metadata`` log, so readers of
    the folder see whole batches only, and a restart from the checkpoint
    neither loses nor repeats rows.
    """
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = _trigger(writer, available_now, processing_time)
    return writer.start(path)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def write_manifest(tables: list[DataFrame], manifest_location: str) -> None:
    """List the data files that hold the committed rows of one or more tables.

    Each input must be a direct scan of a table (file metadata does not survive
    a union, so every table contributes its own list). The list is written as
    headerless text, one URI per line, into a single file named ``manifest``,
    replacing the previous one.
    """
    files = None
    for t in tables:
        part = t.select(F.col("_metadata.file_path").alias("value"))
        files = part if files is None else files.unionByName(part)
    write_single_file(files.distinct(), manifest_location, "manifest")


def write_single_file(lines: DataFrame, folder: str, name: str) -> None:
    """Write lines of text as the file ``name``, replacing an older one in one step."""
    written = f"{folder}/_new-{uuid.uuid4().hex}"
    lines.coalesce(1).write.text(written)
    _move_single_part(lines.sparkSession, written, f"{folder}/{name}")


def _move_single_part(spark: SparkSession, folder: str, target: str) -> None:
    """Rename the one part file in ``folder``, made by this run, and remove the folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    source, final = path(folder), path(target)
    fs = source.getFileSystem(spark._jsc.hadoopConfiguration())
    part = fs.globStatus(path(f"{folder}/part-*"))[0].getPath()
    # One step where the storage can replace files, so readers always find a list.
    spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        final.toUri(), spark._jsc.hadoopConfiguration()).rename(part, final, _overwrite(spark))
    fs.delete(source, True)


def _overwrite(spark: SparkSession):
    """The Java argument list that asks a rename to replace its target."""
    option = spark._jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    return options


# CSV written for other systems: a quoted field keeps blanks and commas, an
# embedded quote is doubled, and NULL is written as \N so it differs from ''.
# In texts, a backslash is doubled and line breaks become \n and \r, so a row
# is always one line and no text can read as NULL.
EXPORT_CSV_OPTIONS = {
    "header": "false", "quote": '"', "escape": '"', "nullValue": "\\N",
    "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd", "quoteAll": "false",
}


def _escape_text(c: Column) -> Column:
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        c = F.replace(c, F.lit(plain), F.lit(escaped))
    return c


def _unescape_text(c: Column) -> Column:
    # Cut at doubled backslashes first: what is left of them only starts breaks.
    breaks = lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.array_join(F.transform(F.split(c, r"\\\\"), breaks), "\\")


def _map_texts(df: DataFrame, change) -> DataFrame:
    return df.withColumns({c: change(F.col(f"`{c}`")) for c, t in df.dtypes if t == "string"})


def export_csv(df: DataFrame, uri: str, *, compression: str | None = None,
               mode: str = "overwrite", options: dict[str, str] | None = None) -> None:
    """Unload rows as CSV files at a target URI (any Hadoop file system).

    Credentials come from the cluster's storage configuration, never from code.
    Doubles are written in Spark's shortest round-trip form, so they read back
    exactly.
    """
    opts = dict(EXPORT_CSV_OPTIONS)
    opts.update(options or {})
    writer = _map_texts(df, _escape_text).write.mode(mode).options(**opts)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(uri)


def read_export_csv(spark: SparkSession, uri: str, schema: str,
                    options: dict[str, str] | None = None) -> DataFrame:
    """Read back files written by ``export_csv`` with the declared types."""
    opts = dict(EXPORT_CSV_OPTIONS)
    opts.update(options or {})
    opts.pop("quoteAll", None)
    opts["emptyValue"] = ""
    return _map_texts(spark.read.options(**opts).schema(schema).csv(uri), _unescape_text)
