"""Purchase-order feeds as chained streams over landing files built here."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from strata.plans import purchase_orders as po
from strata.sources.tables import snapshot
from strata.streaming import feeds

from .compare import assert_same_rows
from .landing import write_csv

UBS_ROWS_1 = [
    ("2", "000001", "B1", "20230926", "INV2", "WH1", "20230920", "1", "2", "3", "4"),
    ("4", "1", "B1", "00000000", "INV4", "WH1", "20230920", "", None, "3", " 7 "),
    ("6", "000002", "B2", "20230231", "INV6", "WH2", "0", "1", "1", "1", "x"),
    ("6", "000002", "B2", "20230231", "INV6", "WH2", "0", "1", "1", "1", "x"),
]
UBS_ROWS_2 = [("8", "000003", "B3", "20231001", "INV8", "WH3", "20230901", "1", "1", "1", "2")]
WBS_ROWS_1 = [
    ("1", "000001", "B1", "092023", "INV1", "WH1", "082023", "1", "", "3", "4",
     "Acme, Inc", "1 Main St, Dock 2", "Town", "NY", "02134", "R1"),
    ("3", "000009", "B9", "92023", "INV3", "WH9", "132023", "1", None, "3", "4",
     "Zed", "2 Side St", None, "CA", "02134-1234", "R2"),
    ("2", "000001", "B1", "012024", "INV2", "WH1", None, "1", "1", "3", "4",
     "Acme, Inc", "1 Main St", "Town", "NY", " 04321 ", "R1"),
]
VENDORS = [("000001", "Acme", "1 Main St", "Town", "NY", 2134, "R1", None),
           ("000001", "Acme", "9 New Rd", "Town", "NY", 2134, "R1", None),
           ("000002", "Bolt", "3 Bay Rd", None, "TX", None, "R2", "extra text"),
           ("000003", "Cog", "4 Hill Rd", "Hill", "MA", 1001, "R3", None)]
VENDOR_DDL = ("VendorId string, VendorName string, VendorAddress string, VendorCity string, "
              "VendorState string, VendorZip bigint, VendorRoute string, _rescued_data string")


def land(root, feed, name, rows):
    header = po.UBS_COLUMNS if feed == "ubs" else po.WBS_COLUMNS
    write_csv(f"{root}/landing/{feed}", name, header, rows)


def frame(spark, feed, rows):
    header = po.UBS_COLUMNS if feed == "ubs" else po.WBS_COLUMNS
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in header))


def test_two_feeds_restart_and_idle_runs(spark, scratch):
    root = scratch
    vendors = spark.createDataFrame(VENDORS, VENDOR_DDL)
    land(root, "ubs", "RPOH_1.csv", UBS_ROWS_1)
    land(root, "wbs", "wbs_1.csv", WBS_ROWS_1)
    feeds.run_feed(spark, root, "ubs", vendors=lambda: vendors)
    feeds.run_feed(spark, root, "wbs")
    land(root, "ubs", "RPOH_2.csv", UBS_ROWS_2)
    feeds.run_feed(spark, root, "ubs", vendors=lambda: vendors)
    feeds.run_feed(spark, root, "ubs", vendors=lambda: vendors)  # idle
    feeds.run_feed(spark, root, "wbs")  # idle
    got = feeds.read_po_header(spark, root)
    expected = po.header(frame(spark, "ubs", UBS_ROWS_1 + UBS_ROWS_2),
                         frame(spark, "wbs", WBS_ROWS_1), vendors)
    assert_same_rows(got.collect(), expected.collect())
    # the duplicated vendor id doubles its UBS row; the unknown '1' is dropped
    ubs = got.where("SOURCE_FLAG = 'UBS'").collect()
    assert sum(1 for r in ubs if r["PONumber"] == "2") == 2
    assert not any(r["PONumber"] == "4" for r in ubs)
    # same PO number on both feeds, told apart by the flag
    assert {r["SOURCE_FLAG"] for r in got.where("PONumber = '2'").collect()} == {"UBS", "WBS"}
    wbs = {r["PONumber"]: r for r in got.where("SOURCE_FLAG = 'WBS'").collect()}
    assert wbs["1"]["VendorZip"] == 2134 and wbs["3"]["VendorZip"] is None
    assert wbs["2"]["VendorZip"] == 4321 and wbs["3"]["ReceivedDate"] is None
    bronze = snapshot(spark, feeds.FeedLayout(root, "wbs").bronze).collect()
    assert sorted(r["ReceivedDate"] for r in bronze) == ["012024", "092023", "92023"]


def test_late_vendor_rows_are_never_revised(spark, scratch):
    root = scratch
    known = spark.createDataFrame(VENDORS[:2], VENDOR_DDL)
    land(root, "ubs", "RPOH_1.csv", UBS_ROWS_1)
    feeds.run_feed(spark, root, "ubs", vendors=lambda: known)
    everyone = spark.createDataFrame(VENDORS, VENDOR_DDL)
    land(root, "ubs", "RPOH_2.csv", UBS_ROWS_2)
    feeds.run_feed(spark, root, "ubs", vendors=lambda: everyone)
    silver = snapshot(spark, feeds.FeedLayout(root, "ubs").silver)
    nums = sorted(r["RPOH_NUM"] for r in silver.collect())
    assert nums == ["2", "2", "8"]


def test_feed_goes_on_when_files_gain_and_reorder_columns(spark, scratch):
    root = scratch
    land(root, "wbs", "wbs_1.csv", WBS_ROWS_1)
    feeds.run_feed(spark, root, "wbs")
    header = ["Note", *reversed(po.WBS_COLUMNS)]
    write_csv(f"{root}/landing/wbs", "wbs_2.csv", header, [("hello", *reversed(WBS_ROWS_1[0]))])
    for _ in range(2):
        feeds.run_feed(spark, root, "wbs")
    bronze = snapshot(spark, feeds.FeedLayout(root, "wbs").bronze)
    expected = [(*r, None) for r in WBS_ROWS_1] + [(*WBS_ROWS_1[0], "hello")]
    assert_same_rows(bronze.select(*po.WBS_COLUMNS, "Note").collect(), expected)
    assert feeds.read_po_header(spark, root).where("PONumber = '1'").distinct().count() == 1


def test_damaged_lines_stay_in_bronze(spark, scratch):
    root = scratch
    land(root, "wbs", "wbs_1.csv", WBS_ROWS_1)
    with open(f"{root}/landing/wbs/wbs_1.csv", "a") as fh:
        fh.write('D1,short\nD3,"open\n')  # made up for the test
    feeds.run_feed(spark, root, "wbs")
    bronze = snapshot(spark, feeds.FeedLayout(root, "wbs").bronze)
    kept = bronze.where("_rescued_data IS NOT NULL").select("PONumber", "_rescued_data", "_source_file").collect()
    assert_same_rows(kept, [(None, "D1,short", "wbs_1.csv"), (None, 'D3,"open', "wbs_1.csv")])
    assert feeds.read_po_header(spark, root).count() == len(WBS_ROWS_1) == bronze.count() - 2


def test_gold_schema_checked(spark):
    df = spark.createDataFrame([("1",)], "PONumber string")
    with pytest.raises(ValueError):
        po.check_canonical(df)
    po.check_canonical(spark.createDataFrame([], po.canonical_schema()))


def test_continuous_mode_picks_up_new_files(spark, scratch):
    root = scratch
    land(root, "wbs", "wbs_1.csv", WBS_ROWS_1[:1])
    feeds.run_feed(spark, root, "wbs")
    queries = feeds.start_feed(spark, root, "wbs", processing_time="1 second")
    try:
        land(root, "wbs", "wbs_2.csv", WBS_ROWS_1[1:])
        for _ in range(2):
            for q in queries:
                q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    assert feeds.read_po_header(spark, root).where(F.col("SOURCE_FLAG") == "WBS").count() == 3
