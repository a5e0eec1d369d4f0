"""Sales transforms shared by the batch and the declarative flows.

Every function here is a pure ``DataFrame -> DataFrame`` step, so the same
code cleans a static table in the batch flow and each micro-batch of a stream
in the declarative flow.

The two flows differ on purpose:

============================  =========================  ==========================
                              batch flow                 declarative flow
============================  =========================  ==========================
order without a customer      dropped (inner join)       kept, NULL name (left join)
NULL order_number             kept                       dropped by a quality rule
order_date in silver          UTC text to the second     UTC calendar day
gold columns                  six                        three (hidden group keys)
============================  =========================  ==========================

In both, ``sales`` is truncated to whole units before it is summed and
``total_sales_amt`` sums ``unit_price`` (not price times quantity). A customer
id held by two customer rows matches both, so its lines count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from strata.functions import epoch_to_day, epoch_to_text, integer_key, lenient_int
from strata.operators.joins import lookup_join
from strata.operators.quality import Expectation, apply_expectations

# Landed order columns with their types. ``sales`` and ``state`` stay text, since
# their values must be kept exactly as they arrived.
ORDER_SCHEMA = StructType([StructField(c, t) for c, t in [
    ("order_number", LongType()), ("customer_id", LongType()), ("order_date", LongType()),
    ("sales", StringType()), ("unit_price", DoubleType()), ("state", StringType())]])
ORDER_COLUMNS = ORDER_SCHEMA.names
SILVER_COLUMNS = ["customer_id", "customer_name", "sales", "order_date", "order_number",
                  "unit_price", "state"]
BATCH_GOLD_KEYS = ["order_number", "order_date", "state", "customer_id"]
LIVE_GOLD_KEYS = ["order_date", "order_number", "state", "customer_id"]

VALID_ORDER_NUMBER = Expectation("valid_order_number", "order_number IS NOT NULL", "drop")


def order_lines(raw: DataFrame) -> DataFrame:
    """The six order columns of landed order lines (file bookkeeping dropped)."""
    return raw.select(*ORDER_COLUMNS)


def customer_lookup(customers: DataFrame) -> DataFrame:
    """Customer rows reduced to the join key text and the name."""
    return customers.select(F.col("customer_id").alias("c_customer_id"), "customer_name")


def _enriched(orders: DataFrame, customers: DataFrame, how: str) -> DataFrame:
    lookup = customer_lookup(customers)
    return lookup_join(orders, lookup, F.col("customer_id"),
                       integer_key(lookup["c_customer_id"]), how)


def clean_batch(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Batch silver: lines inner-joined to each matching customer row, sales cut
    to whole units, order time as UTC text to the second."""
    joined = _enriched(order_lines(orders), customers, "inner")
    return joined.select(
        "customer_id", "customer_name", lenient_int("sales").alias("sales"),
        epoch_to_text("order_date").alias("order_date"), "order_number", "unit_price", "state")


def enrich_live(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Declarative silver before its quality rule: lines left-joined to each
    matching customer row, sales cut to whole units, order date as UTC day."""
    joined = _enriched(order_lines(orders), customers, "left")
    return joined.select(
        "customer_id", "customer_name", lenient_int("sales").alias("sales"),
        epoch_to_day("order_date").alias("order_date"), "order_number", "unit_price", "state")


def clean_live(orders: DataFrame, customers: DataFrame,
               expectations: list[Expectation] | None = None, observation=None) -> DataFrame:
    """Declarative silver: ``enrich_live`` with its rules applied (by default
    ``valid_order_number``, which drops lines without an order number)."""
    rules = [VALID_ORDER_NUMBER] if expectations is None else expectations
    return apply_expectations(enrich_live(orders, customers), rules, observation)


def _sums(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("sales").cast("bigint").alias("total_sales"),
                                 F.sum("unit_price").alias("total_sales_amt"))


def state_rows(df: DataFrame, state: str | None) -> DataFrame:
    """Rows whose state equals ``state`` as exact text; None keeps all."""
    return df if state is None else df.where(F.col("state") == F.lit(state))


def totals_batch(cleaned: DataFrame, state: str | None = "NY") -> DataFrame:
    """Batch gold: sums per order number, order time, state and customer."""
    return _sums(state_rows(cleaned, state), BATCH_GOLD_KEYS).select(
        *BATCH_GOLD_KEYS, "total_sales", "total_sales_amt")


def totals_live_all(cleaned: DataFrame, state: str | None = None) -> DataFrame:
    """Declarative totals per order day, order number, state and customer."""
    return _sums(state_rows(cleaned, state), LIVE_GOLD_KEYS).select(
        *LIVE_GOLD_KEYS, "total_sales", "total_sales_amt")


def totals_live(cleaned: DataFrame, state: str = "NY") -> DataFrame:
    """Declarative gold: the same grouping, showing only the order number, so
    one order number can appear on several rows."""
    return totals_live_all(cleaned, state).select("order_number", "total_sales",
                                                  "total_sales_amt")
