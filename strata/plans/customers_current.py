"""The current customer table: one row per account, kept up to date from landed files.

Customer files repeat accounts, and fix files correct earlier ones. Joined as they
are, they multiply order lines. This table holds each account's row from its last
file, by file name, so files may be processed in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import plain_digits_to_long
from strata.operators.sinks import Namespace, swap_table
from strata.streaming.runner import await_caught_up

TABLE = "customers_current"
ATTRIBUTES = ["customer_name", "customer_city", "signup_date"]


def latest_rows(rows: DataFrame) -> DataFrame:
    """Each account's row from its last file; rows without a numeric id are left out.

    Among several rows of that file the greatest name, city and date decide, with
    NULL as the lowest. The row is taken whole, NULLs included.
    """
    last = F.max(F.struct("_source_file", *ATTRIBUTES)).alias("last")
    return (rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(last)
            .select("customer_id", *(F.col(f"last.{c}") for c in (*ATTRIBUTES, "_source_file"))))


def update_current(stream: DataFrame, ns: Namespace) -> DataFrame:
    """Merge the new rows of a stream of customer files into the stored table.

    A batch that is repeated after a failure changes nothing, since the merge
    takes a maximum.
    """
    new = stream.select(plain_digits_to_long("customer_id").alias("customer_id"), *ATTRIBUTES, "_source_file")
    spark, name = stream.sparkSession, ns.create(stream.sparkSession).name(TABLE)

    def merge(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        known = batch.unionByName(session.table(name)) if session.catalog.tableExists(name) else batch
        swap_table(latest_rows(known), ns, TABLE, "One row per account, from the last file that names it.")

    await_caught_up(new.writeStream.foreachBatch(merge).option("checkpointLocation", ns.checkpoint(TABLE))
                    .trigger(availableNow=True).start())
    spark.catalog.refreshTable(name)
    return spark.table(name)
