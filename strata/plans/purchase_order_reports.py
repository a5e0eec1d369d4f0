"""Reports over the purchase-order feeds, the vendor master and the canonical
header. Each takes ``(spark, raw_dir)`` and returns a lazy DataFrame; the
header is computed with the same transforms the streaming flows use."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import days_between, digits_to_long, pad_left
from strata.operators.joins import anti_lookup, fits_broadcast
from strata.operators.sinks import Namespace, save_table
from strata.plans import purchase_orders as po
from strata.session import work_root
from strata.sources.tables import raw_table


def _ubs(spark, raw_dir):
    return raw_table(spark, raw_dir, "ubs_landing")


def _wbs(spark, raw_dir):
    return raw_table(spark, raw_dir, "wbs_landing")


def _vendors(spark, raw_dir):
    return raw_table(spark, raw_dir, "mdm_vendor")


def ubs_silver(spark: SparkSession, raw_dir: str) -> DataFrame:
    return po.silver(_ubs(spark, raw_dir), po.UBS, _vendors(spark, raw_dir))


def wbs_silver(spark: SparkSession, raw_dir: str) -> DataFrame:
    return po.silver(_wbs(spark, raw_dir), po.WBS)


def ubs_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    return po.gold(ubs_silver(spark, raw_dir), po.UBS)


def wbs_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    return po.gold(wbs_silver(spark, raw_dir), po.WBS)


def header(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The canonical purchase-order header over both feeds."""
    return po.header(_ubs(spark, raw_dir), _wbs(spark, raw_dir), _vendors(spark, raw_dir))


def shipped_cases_by_vendor(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and shipped cases per feed and vendor account."""
    cases = digits_to_long(F.col("ShippedCases"))
    return (header(spark, raw_dir).withColumn("cases", cases)
            .groupBy("SOURCE_FLAG", "VendorAcctNumber")
            .agg(F.count(F.lit(1)).alias("po_rows"), F.sum("cases").alias("total_cases"),
                 F.count_if(F.col("ShippedCases").isNotNull() & F.col("cases").isNull())
                 .cast("bigint").alias("unreadable_cases")))


def monthly_receipts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Purchase orders received per month and feed."""
    return (header(spark, raw_dir)
            .withColumn("received_month", F.trunc("ReceivedDate", "month"))
            .groupBy("SOURCE_FLAG", "received_month")
            .agg(F.count(F.lit(1)).alias("po_rows"),
                 F.countDistinct("PONumber").alias("distinct_po"),
                 F.countDistinct("VendorAcctNumber").alias("vendors")))


def by_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows per feed, orders and vendors per receiving warehouse."""
    return (header(spark, raw_dir).groupBy("WarehouseOfVendor")
            .agg(F.count_if(F.col("SOURCE_FLAG") == "UBS").cast("bigint").alias("ubs_rows"),
                 F.count_if(F.col("SOURCE_FLAG") == "WBS").cast("bigint").alias("wbs_rows"),
                 F.countDistinct("PONumber").alias("distinct_po"),
                 F.countDistinct("VendorAcctNumber").alias("vendors")))


def ship_to_receive_days(spark: SparkSession, raw_dir: str, late_after_days: int = 30) -> DataFrame:
    """Shipment-to-receipt days per vendor over UBS rows with both dates."""
    days = days_between("ReceivedDate", "VendorShipDate")
    return (ubs_gold(spark, raw_dir)
            .where(F.col("ReceivedDate").isNotNull() & F.col("VendorShipDate").isNotNull())
            .withColumn("days", days)
            .groupBy("VendorAcctNumber")
            .agg(F.count(F.lit(1)).alias("po_rows"), F.avg("days").alias("avg_days"),
                 F.max("days").alias("max_days"),
                 F.count_if(F.col("days") > late_after_days).cast("bigint").alias("late_rows")))


def count_by_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Header rows, distinct orders and missing receipt dates per feed."""
    return (header(spark, raw_dir).groupBy("SOURCE_FLAG")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("PONumber").alias("distinct_po"),
                 F.count_if(F.col("ReceivedDate").isNull()).cast("bigint").alias("null_received")))


def unknown_vendor(spark: SparkSession, raw_dir: str) -> DataFrame:
    """UBS rows whose vendor id matches no master id as exact text, and whether
    restoring leading zeros (to six characters) would have matched."""
    vendors = _vendors(spark, raw_dir)
    missing = anti_lookup(_ubs(spark, raw_dir), vendors, F.col("RPOH_VEN"), vendors["VendorId"])
    ids = vendors.select(F.col("VendorId").alias("_vid")).where(F.col("_vid").isNotNull()).distinct()
    if fits_broadcast(ids):
        ids = F.broadcast(ids)
    padded = pad_left(F.col("RPOH_VEN"), 6)
    joined = missing.join(ids, padded == ids["_vid"], "left")
    return joined.select(
        "RPOH_NUM", "RPOH_VEN", "_source_file",
        F.when(F.col("RPOH_VEN").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("_vid").isNotNull()).alias("trimmed_match"))


def unparsable_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per landing row and date field whose non-NULL text does not parse."""
    def bad(df: DataFrame, feed: po.FeedSpec, po_col: str) -> DataFrame:
        received, shipped = feed.date_columns
        fields = F.array(
            F.struct(F.lit("ReceivedDate").alias("field"), F.col(received).alias("raw_value")),
            F.struct(F.lit("VendorShipDate").alias("field"), F.col(shipped).alias("raw_value")))
        return (df.select(F.lit(feed.flag).alias("source_flag"), F.col(po_col).alias("po_number"),
                          F.col("_source_file").alias("source_file"), F.explode(fields).alias("f"))
                .select("source_flag", "po_number", "f.field", "f.raw_value", "source_file")
                .where(F.col("raw_value").isNotNull() & feed.parse_date(F.col("raw_value")).isNull()))

    return bad(_ubs(spark, raw_dir), po.UBS, "RPOH_NUM").unionByName(
        bad(_wbs(spark, raw_dir), po.WBS, "PONumber"))


def quarantine_unparsable_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the report of unparsable dates as a table of its own and return that table."""
    ns = Namespace(f"quarantine_{os.urandom(4).hex()}", work_root(spark, "quarantine")).create(spark)
    return save_table(unparsable_dates(spark, raw_dir), ns, "po_unparsable_dates",
                      comment="One row per landed date text that names no day or month, by feed and field.")


def zip_cast_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct WBS ZIP texts that do not become a number, with their counts."""
    z = F.col("VendorZip")
    trimmed = F.trim(z)
    first5 = F.substring(trimmed, 1, 5)
    return (_wbs(spark, raw_dir).where(z.isNotNull() & digits_to_long(z).isNull())
            .groupBy("VendorZip").agg(F.count(F.lit(1)).alias("row_count"))
            .select("VendorZip", "row_count",
                    F.when(first5.rlike(r"^[0-9]{5}$"), first5).alias("zip5")))


def numbers_in_both_feeds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """PO numbers sent on both feeds, with row counts and a same-vendor flag.

    Each feed is first reduced to one row per (number, vendor) and then to one
    row per number, so a repeated number never multiplies rows in the join.
    """
    u = (_ubs(spark, raw_dir).where(F.col("RPOH_NUM").isNotNull())
         .select(F.col("RPOH_NUM").alias("po_number"), F.col("RPOH_VEN").alias("ven")))
    w = (_wbs(spark, raw_dir).where(F.col("PONumber").isNotNull())
         .select(F.col("PONumber").alias("po_number"), F.col("VendorAcctNumber").alias("ven")))
    u_pairs = u.groupBy("po_number", "ven").agg(F.count(F.lit(1)).alias("n"))
    w_pairs = w.groupBy("po_number", "ven").agg(F.count(F.lit(1)).alias("n"))
    u_rows = u_pairs.groupBy("po_number").agg(F.sum("n").alias("ubs_rows"))
    w_rows = w_pairs.groupBy("po_number").agg(F.sum("n").alias("wbs_rows"))
    shared_vendor = (u_pairs.where(F.col("ven").isNotNull()).select("po_number", "ven")
                     .join(w_pairs.select("po_number", "ven"), ["po_number", "ven"], "left_semi")
                     .select("po_number").distinct().withColumn("same_vendor", F.lit(True)))
    return (u_rows.join(w_rows, "po_number").join(shared_vendor, "po_number", "left")
            .select("po_number", F.col("ubs_rows").cast("bigint"),
                    F.col("wbs_rows").cast("bigint"),
                    F.coalesce("same_vendor", F.lit(False)).alias("same_vendor")))


def vendor_duplicate_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Vendor ids on two or more master rows, with the UBS rows they multiply."""
    dups = (_vendors(spark, raw_dir).groupBy("VendorId")
            .agg(F.count(F.lit(1)).alias("master_rows"),
                 F.countDistinct("VendorAddress").alias("distinct_addresses"))
            .where(F.col("master_rows") >= 2))
    ubs_counts = (_ubs(spark, raw_dir).where(F.col("RPOH_VEN").isNotNull())
                  .groupBy(F.col("RPOH_VEN").alias("VendorId"))
                  .agg(F.count(F.lit(1)).alias("ubs_rows")))
    return (dups.join(ubs_counts, "VendorId", "left")
            .select("VendorId", "master_rows", "distinct_addresses",
                    F.coalesce("ubs_rows", F.lit(0)).cast("bigint").alias("ubs_rows")))


def vendor_rescued_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Vendor master rows carrying rescued text, with its length in characters."""
    return (_vendors(spark, raw_dir).where(F.col("_rescued_data").isNotNull())
            .select("VendorId", "_rescued_data",
                    F.char_length("_rescued_data").cast("int").alias("rescued_chars")))


def parse_yyyymmdd_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct UBS date text with its strict ``yyyyMMdd`` date."""
    texts = _ubs(spark, raw_dir).select(F.explode(F.array("RPOH_RCVDAT", "RPOH_SHPDAT"))
                                        .alias("raw_value")).distinct()
    return texts.select("raw_value", po.UBS.parse_date(F.col("raw_value")).alias("parsed"))


def parse_mmyyyy_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct WBS date text with its first-of-month date."""
    texts = _wbs(spark, raw_dir).select(F.explode(F.array("ReceivedDate", "VendorShipDate"))
                                        .alias("raw_value")).distinct()
    return texts.select("raw_value", po.WBS.parse_date(F.col("raw_value")).alias("parsed"))


def vendor_zip_to_long(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct WBS ZIP text with its whole-number value."""
    return (_wbs(spark, raw_dir).select("VendorZip").distinct()
            .select("VendorZip", digits_to_long("VendorZip").alias("zip_number")))


def vendor_route_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Purchase orders and shipped cases per vendor delivery route across both
    feeds, to plan receiving docks."""
    cases = digits_to_long(F.col("ShippedCases"))
    return (header(spark, raw_dir).groupBy("VendorRoute")
            .agg(F.count_if(F.col("SOURCE_FLAG") == "UBS").cast("bigint").alias("ubs_rows"),
                 F.count_if(F.col("SOURCE_FLAG") == "WBS").cast("bigint").alias("wbs_rows"),
                 F.countDistinct("PONumber").alias("distinct_po"),
                 F.sum(cases).alias("total_cases")))
