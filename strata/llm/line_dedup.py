"""Drop lines that many documents share: menus, licence notes, footers.

Lines are compared by two hashes of their key (the line without surrounding
white space and ASCII case). The hashes are dealt out by range and sorted by
document and position, so that each task streams over them and keeps the first
occurrence within each document. A range may split a very common line between
tasks, since what remains is a plain count with partial sums. The outcome for a document is a bitmap with one bit per
line, not its text. Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY = ["key_a", "key_b"]
DOCUMENT = ["doc_id", "text_hash"]


def _lines_of(text: str) -> Column:
    return F.split(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")), "\n")


def _identity(docs: DataFrame, text: str, doc_id: str) -> list[Column]:
    """The columns that tell documents apart; ids alone may repeat or be NULL."""
    return [F.col(f"`{doc_id}`").alias("doc_id"),
            F.xxhash64(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))).alias("text_hash")]


def line_bitmaps(docs: DataFrame, min_documents: int = 10, min_length: int = 1, text: str = "text",
                 doc_id: str = "doc_id") -> DataFrame:
    """Which lines of each document to keep.

    Lines whose key has at least `min_length` characters and occurs in at least
    `min_documents` documents are dropped everywhere. Returns `doc_id`,
    `text_hash` and `keep`, an array of longs that holds 64 lines each, lowest
    bit first. A NULL or empty text is one empty line. Rows with the same id and
    text count as one document and share one bitmap; an empty table gives none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    split = docs.select(*_identity(docs, text, doc_id), F.posexplode(_lines_of(text)).alias("line", "content"))
    key = F.translate(F.btrim("content", F.lit(WHITE_SPACE)), UPPER, UPPER.lower())
    lines = split.select(*DOCUMENT, "line", key.alias("key")).select(
        *DOCUMENT, "line", *(F.when(F.length("key") >= min_length, h).alias(n) for n, h in zip(
            KEY, (F.xxhash64("key"), F.hash("key")))))
    # A few numbers per line, read three times below, so the texts are split once.
    lines = lines.checkpoint()
    ranged = (lines.filter(F.col("key_a").isNotNull()).repartitionByRange(*KEY, *DOCUMENT)
              .sortWithinPartitions(*KEY, *DOCUMENT, "line"))
    occurrence = F.row_number().over(Window.partitionBy(*KEY, *DOCUMENT).orderBy("line"))
    firsts = ranged.withColumn("occurrence", occurrence).filter("occurrence = 1")
    # Stored, so that the join below shuffles it anew: Spark splits the lines of a
    # hot key between tasks only where both sides come straight from a shuffle.
    common = firsts.groupBy(*KEY).agg(F.count("*").alias("n")).filter(F.col("n") >= min_documents).checkpoint()
    kept = lines.join(common, KEY, "left").select(
        *DOCUMENT, F.expr("line div 64").alias("part"),
        F.when(F.col("n").isNull(), F.expr("shiftleft(1L, line % 64)")).otherwise(F.lit(0).cast("long")).alias("bit"))
    parts = kept.groupBy(*DOCUMENT, "part").agg(F.bit_or("bit").alias("bits"))
    return parts.groupBy(*DOCUMENT).agg(F.array_sort(F.collect_list(F.struct("part", "bits"))).alias("parts")).select(
        *DOCUMENT, F.col("parts.bits").alias("keep"))


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1, text: str = "text",
                      doc_id: str = "doc_id") -> DataFrame:
    """`docs` without the lines that `line_bitmaps` drops, plus `n_lines` and `n_dropped`.

    All rows stay, repeated ones too; a text that loses every line becomes empty.
    """
    bitmaps = line_bitmaps(docs, min_documents, min_length, text, doc_id)
    bitmaps = bitmaps.select(*(F.col(c).alias(f"__{c}") for c in bitmaps.columns))
    own = docs.withColumns(dict(zip(("__id", "__hash"), _identity(docs, text, doc_id))))
    joined = own.join(bitmaps, F.col("__id").eqNullSafe(F.col("__doc_id")) & (F.col("__hash") == F.col("__text_hash")))
    lines = joined.withColumn("__lines", _lines_of(text))
    stays = lambda line, i: F.expr("__keep")[F.floor(i / 64).cast("int")].bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), i % 64)) != 0
    left = lines.withColumn("__left", F.filter("__lines", stays))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    return left.select(*kept, F.array_join("__left", "\n").alias(text), F.size("__lines").cast("long").alias("n_lines"),
                       (F.size("__lines") - F.size("__left")).cast("long").alias("n_dropped"))


def common_lines_dropped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document before and after dropping what ten documents share."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
