"""From raw documents to a training mixture, in five stages.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame that the next
one gets as its `docs`, written and read again in between. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontaminate import find_benchmark_passages
from strata.llm.line_dedup import drop_common_lines
from strata.llm.quality_rules import judge_quality, train_ngram_model
from strata.llm.simhash import first_of_each
from strata.llm.source_mix import mix_sources
from strata.session import work_root


def _aside(column: str) -> str:
    return column if column in ("doc_id", "text") else f"__own_{column}"


def _set_aside(docs: DataFrame) -> DataFrame:
    """`docs` with names for its other columns that no operator gives to a result."""
    return docs.withColumnsRenamed({c: _aside(c) for c in docs.columns})


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*(F.col(f"`{_aside(c)}`").alias(c) for c in docs.columns))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules; NULL and empty texts don't. Repeated rows are judged alike."""
    model = train_ngram_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _restored(judge_quality(_set_aside(docs), model).filter("kept"), docs)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out the lines that many documents share; the documents stay, those without text and repeated rows too."""
    cut = drop_common_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Texts without words are near duplicates of each other, and so are repeated rows.
    """
    return first_of_each(docs, shingle=3, distance=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item. NULL and empty texts hold none."""
    found = find_benchmark_passages(_set_aside(docs).withColumn("__searched", F.col("text")),
                                    spark.read.parquet(f"{sf_dir}/benchmark.parquet"), text="__searched")
    return _restored(found.filter(F.size("hits") == 0), docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture: a row for every use of a document."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_common_lines),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
