"""Tables that are kept up to date over several runs, from small inputs made up here."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from strata.operators.sinks import Namespace, swap_table
from strata.plans import customers_current
from strata.sources.csv import header_schema, stream_csv
from strata.streaming import backfill, feeds

from .compare import assert_same_rows
from .landing import write_csv
from .test_po_streams import UBS_ROWS_1, UBS_ROWS_2, VENDOR_DDL, VENDORS, land


@pytest.fixture
def ns(spark, scratch):
    return Namespace(f"stored_{uuid.uuid4().hex}", scratch).create(spark)


def test_swap_reads_its_own_table_and_survives_failure(spark, ns):
    swap_table(spark.range(3), ns, "numbers")
    swap_table(spark.table(ns.name("numbers")).where("id > 0"), ns, "numbers")
    with pytest.raises(Exception, match="broken"):
        swap_table(spark.table(ns.name("numbers")).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), ns, "numbers")
    assert sorted(r.id for r in spark.table(ns.name("numbers")).collect()) == [1, 2]


def test_current_customers_follow_file_names_not_arrival(spark, scratch, ns):
    landing, header = f"{scratch}/landing", ["customer_id", "customer_name", "customer_city", "signup_date"]
    update = lambda: customers_current.update_current(stream_csv(spark, landing, header_schema(spark, landing)), ns)
    write_csv(landing, "customers_2_fix.csv", header, [(" 007 ", "Ann B", None, "2023-01-01"), ("7", "Ann A", "Rome", "2023-01-01")])
    update()
    write_csv(landing, "customers_1.csv", header, [
        ("7", "Zoe", "Oslo", "2022-01-01"), ("8", "Bo", "Bonn", None), ("TMP-1", "Cy", None, None), (None, "Di", None, None)])
    expected = [(7, "Ann B", None, "2023-01-01", "customers_2_fix.csv"), (8, "Bo", "Bonn", None, "customers_1.csv")]
    for _ in range(2):  # the second run finds no new file
        assert_same_rows(update().collect(), expected)


def test_orders_wait_for_their_vendor(spark, scratch, ns):
    vendors = spark.createDataFrame(VENDORS, VENDOR_DDL)
    known = vendors.where("VendorId <> '000002'")
    orders = lambda: sorted(r.PONumber for r in feeds.read_po_header(spark, scratch, ("ubs",)).collect())
    waiting = lambda: sorted(r.RPOH_NUM for r in spark.table(ns.name(backfill.waiting_table("ubs"))).collect())
    land(scratch, "ubs", "RPOH_1.csv", UBS_ROWS_1)
    backfill.run_feed(spark, scratch, "ubs", known, ns)
    assert (orders(), waiting()) == (["2", "2"], ["4", "6", "6"])
    for _ in range(2):
        backfill.backfill(spark, scratch, "ubs", vendors, ns)
        assert (orders(), waiting()) == (["2", "2", "6", "6"], ["4"])
    land(scratch, "ubs", "RPOH_2.csv", UBS_ROWS_2)
    backfill.run_feed(spark, scratch, "ubs", vendors, ns)
    assert (orders(), waiting()) == (["2", "2", "6", "6", "8"], ["4"])


@pytest.mark.parametrize("broken_at", [1, 2])
def test_a_backfill_that_was_broken_off_delivers_once(spark, scratch, ns, monkeypatch, broken_at):
    vendors = spark.createDataFrame(VENDORS, VENDOR_DDL)
    orders = lambda: sorted(r.PONumber for r in feeds.read_po_header(spark, scratch, ("ubs",)).collect())
    land(scratch, "ubs", "RPOH_1.csv", UBS_ROWS_1)
    backfill.run_feed(spark, scratch, "ubs", vendors.where("VendorId <> '000002'"), ns)
    swaps = []

    def swap(*args, **options):
        swaps.append(args)
        if len(swaps) == broken_at:
            raise RuntimeError("stopped")
        return swap_table(*args, **options)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(backfill, "swap_table", swap)
        backfill.backfill(spark, scratch, "ubs", vendors, ns)
    land(scratch, "ubs", "RPOH_2.csv", UBS_ROWS_2)
    backfill.run_feed(spark, scratch, "ubs", vendors, ns)
    backfill.backfill(spark, scratch, "ubs", vendors, ns)
    assert orders() == ["2", "2", "6", "6", "8"]
