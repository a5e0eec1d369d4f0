"""The batch and declarative sales flows over landing files built here."""

import os

import pytest
from strata.operators.sinks import Namespace
from strata.plans import sales

ORDER_HEADER = ["order_number", "customer_id", "order_date", "sales", "unit_price", "state"]
# Made-up order lines: a NULL order number, dirty sales texts, lower-case and padded
# states, an account with two customer rows, an unknown account and a repeated line.
ORDERS_1 = [
    ("10", "1", "1695690000", "12.75", "2.5", "NY"),
    ("10", "1", "1695693600", " 3.5 ", "1.0", "NY"),
    ("11", "2", "1695690000", "N/A", "4.0", "NY"),
    (None, "1", "1695690000", "7", "1.0", "NY"),
    ("12", "3", "1695690000", "", "3.0", "ny"),
    ("13", "99", "1695690000", "-2.9", None, "NY"),
    ("13", "99", "1695690000", "-2.9", None, "NY"),
]
ORDERS_2 = [("14", "2", "1695776400", "1e3", "5.0", " NY"), ("15", None, None, None, "1.0", "NY")]
CUSTOMER_HEADER = ["customer_id", "customer_name", "customer_city", "signup_date"]
CUSTOMERS = [("0001", "Ann", "Oak", "2021-01-01"), (" 2 ", "Bo", None, "2021-01-02"),
             ("2", "Bo Edited", "Elm", "2021-01-03"), ("TMP-3", "Temp", None, "2021-01-04"),
             ("3", None, "Ash", "2021-01-05")]


def ns_for(scratch, name):
    return Namespace(f"{name}_{os.path.basename(scratch).replace('-', '_')}", f"{scratch}/lake")


def as_frames(spark, orders_rows):
    orders = spark.createDataFrame(
        [tuple(None if v is None else v for v in r) for r in orders_rows],
        ", ".join(f"{c} string" for c in ORDER_HEADER)).selectExpr(
        "CAST(order_number AS BIGINT) order_number", "CAST(customer_id AS BIGINT) customer_id",
        "CAST(order_date AS BIGINT) order_date", "sales", "CAST(unit_price AS DOUBLE) unit_price",
        "state")
    customers = spark.createDataFrame(CUSTOMERS, ", ".join(f"{c} string" for c in CUSTOMER_HEADER))
    return orders, customers


def test_flows_differ_as_designed(spark):
    orders, customers = as_frames(spark, ORDERS_1)
    batch = sales.clean_batch(orders, customers).collect()
    live = sales.clean_live(orders, customers).collect()
    # the batch flow drops unknown accounts and keeps NULL order numbers
    assert any(r["order_number"] is None for r in batch)
    assert not any(r["customer_id"] == 99 for r in batch)
    # the declarative flow keeps unknown accounts and drops NULL order numbers
    assert any(r["customer_id"] == 99 and r["customer_name"] is None for r in live)
    assert not any(r["order_number"] is None for r in live)
    # an account with two customer rows doubles its lines in both
    assert sum(1 for r in batch if r["customer_id"] == 2) == 2
