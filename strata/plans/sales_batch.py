"""The batch sales flow: landed CSV files to bronze, silver and gold tables.

Each layer is a named table in a caller-chosen database. A layer run fails if
its table already exists, unless the caller asks to replace it, so a second
run can never silently append duplicates. Types of the landed files are
inferred in one pass; account ids stay text because not every id is numeric.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from strata.operators.preview import limit_rows
from strata.operators.sinks import Namespace, save_table
from strata.plans import sales
from strata.sources.csv import DEFAULT_DIALECT, CsvDialect, read_csv

CUSTOMER_HINTS = {"customer_id": StringType(), "customer_name": StringType()}
LAYER_TABLES = {
    "bronze_sales_order": "sales_order",
    "bronze_customer": "customer",
    "silver": "sales_orders_cleaned",
    "gold": "sales_order_in_ny",
}


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def load_bronze(spark: SparkSession, landing: str, ns: Namespace, table: str, *,
                hints: dict | None = None, schema: StructType | None = None,
                replace: bool = False, dialect: CsvDialect = DEFAULT_DIALECT) -> DataFrame:
    """Read every landed file into a bronze table, with the given or inferred types."""
    df = read_csv(spark, landing, schema=schema, dialect=dialect, hints=hints)
    return save_table(df, ns, table, mode=_mode(replace))


def build_silver(spark: SparkSession, ns: Namespace, replace: bool = False) -> DataFrame:
    """Silver from the bronze tables, read by name."""
    cleaned = sales.clean_batch(spark.table(ns.name("sales_order")),
                                spark.table(ns.name("customer")))
    return save_table(cleaned, ns, "sales_orders_cleaned", mode=_mode(replace))


def build_gold(spark: SparkSession, ns: Namespace, state: str = "NY",
               replace: bool = False) -> DataFrame:
    """Gold totals for one state from the silver table, read by name."""
    gold = sales.totals_batch(spark.table(ns.name("sales_orders_cleaned")), state)
    return save_table(gold, ns, "sales_order_in_ny", mode=_mode(replace))


@dataclass
class BatchRun:
    bronze_orders: DataFrame
    bronze_customers: DataFrame
    silver: DataFrame
    gold: DataFrame

    def preview(self, n: int = 5) -> dict[str, DataFrame]:
        """A few rows of the first and the last layer."""
        return {"bronze": limit_rows(self.bronze_orders, n), "gold": limit_rows(self.gold, n)}


def run(spark: SparkSession, orders_landing: str, customers_landing: str, ns: Namespace,
        state: str = "NY", replace: bool = False,
        dialect: CsvDialect = DEFAULT_DIALECT) -> BatchRun:
    """Run the layers in order; each is readable by name afterwards."""
    ns.create(spark)
    orders = load_bronze(spark, orders_landing, ns, "sales_order", schema=sales.ORDER_SCHEMA,
                         replace=replace, dialect=dialect)
    customers = load_bronze(spark, customers_landing, ns, "customer", hints=CUSTOMER_HINTS,
                            replace=replace, dialect=dialect)
    silver = build_silver(spark, ns, replace)
    gold = build_gold(spark, ns, state, replace)
    return BatchRun(orders, customers, silver, gold)


def layer_row_counts(spark: SparkSession, ns: Namespace) -> DataFrame:
    """Rows of each layer table, for reconciliation after a run."""
    parts = [spark.table(ns.name(t)).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(layer).alias("layer"), "row_count")
             for layer, t in LAYER_TABLES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
