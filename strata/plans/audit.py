"""Ingest audits: what arrived in each landing zone, file by file.

Every raw landing table records the file a row came in (``_source_file``).
Counting rows and distinct rows per file reconciles bronze tables with what
arrived and exposes files delivered with repeated lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import epoch_to_day, integer_key, parse_yyyymmdd
from strata.sources.tables import raw_table

# Landing zones and the raw table each one fills.
LANDING_ZONES = {"orders": "sales_orders_raw", "customers": "customers",
                 "ubs": "ubs_landing", "wbs": "wbs_landing"}


def file_row_counts(rows: DataFrame, zone: str, file_column: str = "_source_file") -> DataFrame:
    """Rows and distinct rows per landed file of one zone.

    Rows are first grouped by every column (NULL equal to NULL), which spreads
    the work by row content; the per-file totals are then summed from those
    groups, so a large file never has to be deduplicated in one task.
    """
    values = [c for c in rows.columns if c != file_column]
    per_row = rows.groupBy(file_column, *values).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy(file_column)
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(zone).alias("zone"), file_column, "row_count", "distinct_rows"))


def landing_file_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and distinct rows per landed file, for every landing zone."""
    parts = [file_row_counts(raw_table(spark, raw_dir, table), zone)
             for zone, table in LANDING_ZONES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_lines_by_file(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Landed order files that carry exact repeated lines, with how many extra
    copies each holds, to catch double deliveries before they inflate totals."""
    counts = file_row_counts(raw_table(spark, raw_dir, "sales_orders_raw"), "orders")
    return (counts.where(F.col("row_count") > F.col("distinct_rows"))
            .select("_source_file", "row_count", "distinct_rows",
                    (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows")))


def late_arrivals(spark: SparkSession, raw_dir: str, after_days: int = 7) -> DataFrame:
    """Landed order files with lines that came more than ``after_days`` days after
    their order day, and the order days to work through again because of them.

    Lines are first counted per file and late day, so a large file is a few rows
    when its totals are made. Lines and files without a real day are never late.
    """
    landed = parse_yyyymmdd(F.regexp_extract("_source_file", r"(?:^|[^0-9])([0-9]{8})(?:[^0-9]|$)", 1))
    day = epoch_to_day("order_date")
    per_day = (raw_table(spark, raw_dir, "sales_orders_raw")
               .select("_source_file", F.when(F.datediff(landed, day) > after_days, day).alias("late_day"))
               .groupBy("_source_file", "late_day").agg(F.count(F.lit(1)).alias("n")))
    return (per_day.groupBy("_source_file")
            .agg(F.sum("n").alias("line_count"),
                 F.sum(F.when(F.col("late_day").isNotNull(), F.col("n"))).alias("late_lines"),
                 F.min("late_day").alias("oldest_order_day"), F.count("late_day").alias("order_days"))
            .where(F.col("late_lines") > 0)
            .select("_source_file", landed.alias("landing_day"), "line_count", "late_lines", "oldest_order_day",
                    "order_days", F.datediff(landed, "oldest_order_day").alias("max_days_late")))


def customer_name_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Integer account ids whose customer rows carry more than one distinct
    non-NULL name (for example a name edited in a later fix file)."""
    customers = raw_table(spark, raw_dir, "customers")
    return (customers.select(integer_key("customer_id").alias("customer_key"), "customer_name")
            .where(F.col("customer_key").isNotNull())
            .groupBy("customer_key")
            .agg(F.count(F.lit(1)).alias("customer_rows"),
                 F.countDistinct("customer_name").alias("distinct_names"),
                 F.min("customer_name").alias("first_name"),
                 F.max("customer_name").alias("last_name"))
            .where(F.col("distinct_names") >= 2))
