"""A feed that keeps purchase orders of unknown vendors and delivers them later.

``feeds.run_feed`` leaves such orders out for good. Here each batch of bronze rows
is split once: orders with a vendor go to gold, the others to a table of waiting
orders. ``backfill`` delivers them when the vendor master has grown.

Gold is written in parts named after the batch or backfill that made them, so one
repeated after a failure replaces its own part. A backfill first notes its name at
the orders that it is about to deliver. If it is broken off, they keep that name
whatever runs next, and the next backfill finishes it before it begins its own.
``feeds.read_po_header`` reads the result; a feed has to stay with one of the two
ways of running from its start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import anti_lookup
from strata.operators.sinks import Namespace, swap_table
from strata.plans import purchase_orders as po
from strata.streaming.feeds import FeedLayout, run_bronze, stream_bronze
from strata.streaming.runner import await_caught_up


def waiting_table(feed: str) -> str:
    return f"{feed}_waiting_orders"


def _deliver(rows: DataFrame, spec: po.FeedSpec, vendors: DataFrame, layout: FeedLayout, part: str) -> None:
    delivered = po.gold(po.silver(rows, spec, vendors), spec)
    delivered.write.mode("overwrite").parquet(f"{layout.gold}/part={part}")


def _without_vendor(rows: DataFrame, spec: po.FeedSpec, vendors: DataFrame) -> DataFrame:
    return anti_lookup(rows, vendors, F.col(spec.vendor_key), vendors["VendorId"])


def run_feed(spark: SparkSession, root: str, feed: str, vendors: DataFrame, ns: Namespace,
             max_files_per_trigger: int | None = None) -> None:
    """Carry new landing files to gold or, without a known vendor, to the waiting orders."""
    spec, layout, table = po.FEEDS[feed], FeedLayout(root, feed), waiting_table(feed)
    ns.create(spark)
    run_bronze(spark, root, feed, max_files_per_trigger)

    def split(batch: DataFrame, number: int) -> None:
        session, master = batch.sparkSession, vendors
        _deliver(batch, spec, master, layout, f"batch-{number}")
        waiting = _without_vendor(batch, spec, master).select(*spec.columns, F.lit(number).cast("long").alias("batch"), F.lit(None).cast("string").alias("delivery"))
        if session.catalog.tableExists(ns.name(table)):
            earlier = session.table(ns.name(table)).where(F.col("batch") != number)
            waiting = earlier.unionByName(waiting)
        swap_table(waiting, ns, table, "Purchase orders whose vendor is not in the master yet.")

    rows = stream_bronze(spark, layout, max_files_per_trigger)
    await_caught_up(rows.writeStream.foreachBatch(split).option("checkpointLocation", layout.checkpoint("delivery"))
                    .trigger(availableNow=True).start())
    spark.catalog.refreshTable(ns.name(table))


def backfill(spark: SparkSession, root: str, feed: str, vendors: DataFrame, ns: Namespace) -> None:
    """Deliver the waiting orders whose vendor is known by now; the others go on waiting."""
    spec, table = po.FEEDS[feed], waiting_table(feed)
    _finish(spark, root, feed, vendors, ns)
    waiting = spark.table(ns.name(table))
    known = waiting.join(vendors.select("VendorId").distinct(), F.col(spec.vendor_key) == F.col("VendorId"), "left_semi")
    named = known.withColumn("delivery", F.lit(uuid.uuid4().hex))
    swap_table(_without_vendor(waiting, spec, vendors).unionByName(named), ns, table)
    _finish(spark, root, feed, vendors, ns)


def _finish(spark: SparkSession, root: str, feed: str, vendors: DataFrame, ns: Namespace) -> None:
    """Deliver the orders that carry the name of a backfill, and take them off the table."""
    spec, table = po.FEEDS[feed], waiting_table(feed)
    waiting = spark.table(ns.name(table))
    begun = [r.delivery for r in waiting.select("delivery").where("delivery IS NOT NULL").distinct().collect()]
    for name in begun:  # one at most, unless the table was edited by hand
        _deliver(waiting.where(F.col("delivery") == name), spec, vendors, FeedLayout(root, feed), f"backfill-{name}")
    if begun:
        gone = _without_vendor(waiting.where("delivery IS NOT NULL"), spec, vendors).withColumn("delivery", F.lit(None).cast("string"))
        swap_table(waiting.where("delivery IS NULL").unionByName(gone), ns, table)
