"""Sales reports over the raw order lines and customer rows.

Each report takes ``(spark, raw_dir)``, where ``raw_dir`` holds the raw tables
as ``<name>.parquet``, and returns a lazy DataFrame. Reports that describe a
silver or gold layer compute it with the same transforms the flows use, so a
report and its table can never drift apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import clean_code, epoch_to_day, epoch_to_month, epoch_to_text, integer_key, lenient_int
from strata.operators.aggregates import top_k_with_ties
from strata.operators.joins import anti_lookup
from strata.operators.quality import expectation_metrics
from strata.plans import sales
from strata.sources.tables import raw_table


def _orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.order_lines(raw_table(spark, raw_dir, "sales_orders_raw"))


def _customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_table(spark, raw_dir, "customers")


def cleaned_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Batch silver rows: lines inner-joined to their customer rows."""
    return sales.clean_batch(_orders(spark, raw_dir), _customers(spark, raw_dir))


def cleaned_live(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Declarative silver rows: left-joined lines with an order number."""
    return sales.clean_live(_orders(spark, raw_dir), _customers(spark, raw_dir))


def totals_all_states_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Batch totals per order number, order time, state and customer, all states."""
    return sales.totals_batch(cleaned_batch(spark, raw_dir), state=None)


def totals_all_states_live(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Declarative totals per order day, order number, state and customer, all states."""
    return sales.totals_live_all(cleaned_live(spark, raw_dir), state=None)


def ny_totals_batch(spark: SparkSession, raw_dir: str, state: str = "NY") -> DataFrame:
    return sales.totals_batch(cleaned_batch(spark, raw_dir), state)


def ny_totals_live(spark: SparkSession, raw_dir: str, state: str = "NY") -> DataFrame:
    return sales.totals_live(cleaned_live(spark, raw_dir), state)


def orders_without_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines the batch join drops: no customer row has their id."""
    customers = _customers(spark, raw_dir)
    return anti_lookup(_orders(spark, raw_dir), customers, F.col("customer_id"),
                       integer_key(customers["customer_id"]))


def duplicate_customer_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Integer account ids held by two or more customer rows, with the number of
    order lines each one multiplies."""
    keys = (_customers(spark, raw_dir).select(integer_key("customer_id").alias("customer_key"))
            .where(F.col("customer_key").isNotNull())
            .groupBy("customer_key").agg(F.count(F.lit(1)).alias("customer_rows"))
            .where(F.col("customer_rows") >= 2))
    # Order lines are pre-aggregated per account before meeting the (few)
    # duplicated keys, so a hot account costs one partial-aggregate row.
    lines = (_orders(spark, raw_dir).where(F.col("customer_id").isNotNull())
             .groupBy(F.col("customer_id").alias("customer_key"))
             .agg(F.count(F.lit(1)).alias("order_lines")))
    return (keys.join(lines, "customer_key", "left")
            .select("customer_key", "customer_rows",
                    F.coalesce("order_lines", F.lit(0)).cast("bigint").alias("order_lines")))


def daily_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines, orders and sums per UTC order day over declarative silver."""
    return (cleaned_live(spark, raw_dir).groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.countDistinct("order_number").alias("order_count"),
                 F.sum("sales").cast("bigint").alias("total_sales"),
                 F.sum("unit_price").alias("total_sales_amt")))


def customer_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, lines and sums per (customer id, customer name) over declarative silver."""
    return (cleaned_live(spark, raw_dir).groupBy("customer_id", "customer_name")
            .agg(F.countDistinct("order_number").alias("order_count"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.sum("sales").cast("bigint").alias("total_sales"),
                 F.sum("unit_price").alias("total_sales_amt")))


def flows_difference(spark: SparkSession, raw_dir: str, state: str = "NY") -> DataFrame:
    """Order numbers whose totals differ between the batch and declarative gold.

    Both gold tables are reduced to one row per order number before the full
    outer join, so the join sees each key once per side. NULL order numbers
    are matched to each other through a null-safe comparison.
    """
    def per_order(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("order_number").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.sum("total_sales").alias(f"{prefix}_total_sales"),
            F.sum("total_sales_amt").alias(f"{prefix}_total_sales_amt"))

    b = per_order(ny_totals_batch(spark, raw_dir, state), "batch").withColumnRenamed(
        "order_number", "b_order")
    v = per_order(ny_totals_live(spark, raw_dir, state), "live").withColumnRenamed(
        "order_number", "l_order")
    j = b.join(v, b["b_order"].eqNullSafe(v["l_order"]), "full")
    br = F.coalesce("batch_rows", F.lit(0)).cast("bigint")
    lr = F.coalesce("live_rows", F.lit(0)).cast("bigint")
    bs, ls = F.col("batch_total_sales"), F.col("live_total_sales")
    ba, la = F.col("batch_total_sales_amt"), F.col("live_total_sales_amt")
    amt_differs = F.when(ba.isNull() & la.isNull(), F.lit(False)).when(
        ba.isNull() | la.isNull(), F.lit(True)).otherwise(
        F.abs(ba - la) > F.lit(1e-6) * F.greatest(F.abs(ba), F.abs(la)))
    differs = (br != lr) | ~bs.eqNullSafe(ls) | amt_differs
    return j.where(differs).select(
        F.coalesce("b_order", "l_order").alias("order_number"), br.alias("batch_rows"),
        lr.alias("live_rows"), bs.alias("batch_total_sales"), ls.alias("live_total_sales"),
        ba.alias("batch_total_sales_amt"), la.alias("live_total_sales_amt"))


def state_value_profile(spark: SparkSession, raw_dir: str, state: str = "NY") -> DataFrame:
    """Lines per raw state text, and whether the exact state filter keeps them."""
    return (_orders(spark, raw_dir).groupBy("state")
            .agg(F.count(F.lit(1)).alias("line_count"))
            .select("state", "line_count", (F.col("state") == F.lit(state)).alias("is_exact_ny")))


def ny_order_numbers_repeated(spark: SparkSession, raw_dir: str, state: str = "NY") -> DataFrame:
    """Order numbers on two or more rows of the declarative gold table."""
    groups = sales.totals_live_all(cleaned_live(spark, raw_dir), state)
    return (groups.groupBy("order_number")
            .agg(F.count(F.lit(1)).alias("gold_rows"),
                 F.countDistinct("order_date").alias("order_days"),
                 F.countDistinct("customer_id").alias("customers"))
            .where(F.col("gold_rows") >= 2))


def sales_text_to_int(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct landed sales text with its whole-unit value."""
    return (_orders(spark, raw_dir).select("sales").distinct()
            .select("sales", lenient_int("sales").alias("sales_int")))


def order_epoch_to_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct order epoch with its UTC text to the second."""
    return (_orders(spark, raw_dir).select("order_date").distinct()
            .select("order_date", epoch_to_text("order_date").alias("order_time")))


def order_epoch_to_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct order epoch with its UTC calendar day."""
    return (_orders(spark, raw_dir).select("order_date").distinct()
            .select("order_date", epoch_to_day("order_date").alias("order_day")))


def hot_account_share(spark: SparkSession, raw_dir: str, k: int = 10,
                      state: str = "NY") -> DataFrame:
    """The k accounts with the most order lines (ties kept), with their share of
    all lines and their exact-state lines. Used to size skewed joins."""
    per_account = (_orders(spark, raw_dir).groupBy("customer_id")
                   .agg(F.count(F.lit(1)).alias("line_count"),
                        F.count_if(F.col("state") == F.lit(state)).alias("ny_lines")))
    # One scalar; Parquet answers a row count from file footers.
    total_lines = _orders(spark, raw_dir).count()
    top = top_k_with_ties(per_account, "line_count", k)
    return (top.select("customer_id", "line_count",
                       (F.col("line_count") / F.lit(float(max(total_lines, 1)))).alias("line_share"),
                    F.col("ny_lines").cast("bigint").alias("ny_lines"))
            .orderBy(F.desc("line_count"), "customer_id"))


def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue (units times price) per month and state. Repeated lines of a file
    count once, states are brought to one spelling, and milliseconds are read as such."""
    lines = raw_table(spark, raw_dir, "sales_orders_raw").distinct()
    amount = lenient_int("sales") * F.col("unit_price")
    return (lines.select(epoch_to_month("order_date").alias("order_month"), clean_code("state").alias("state"),
                         "order_number", amount.alias("amount"))
            .groupBy("order_month", "state")
            .agg(F.count(F.lit(1)).alias("line_count"), F.countDistinct("order_number").alias("order_count"),
                 F.sum("amount").alias("revenue"),
                 F.count_if(F.col("amount").isNull()).cast("bigint").alias("unpriced_lines")))


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accounts that order again, by the month of their first order.

    An account's distinct months are gathered first, with partial sets on the
    map side, so an account with a large part of all lines is one small row.
    """
    months = (_orders(spark, raw_dir).select("customer_id", epoch_to_month("order_date").alias("month"))
              .dropna().groupBy("customer_id").agg(F.collect_set("month").alias("months")))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = (12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")).cast("int")
    counts = (active.groupBy("cohort_month", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active_accounts")))
    # Everyone is active in the first month, so the largest count is the cohort's size.
    size = F.max("active_accounts").over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_later", size.alias("cohort_size"), "active_accounts",
                         (F.col("active_accounts") / size).alias("retention"))


def valid_order_number_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pass and fail counts of the order-number rule over declarative silver
    rows before the drop, in one aggregate pass."""
    before = sales.enrich_live(_orders(spark, raw_dir), _customers(spark, raw_dir))
    return expectation_metrics(before, [sales.VALID_ORDER_NUMBER])
