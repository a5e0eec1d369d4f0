"""Purchase-order feeds conformed into one canonical header table.

Two feeds deliver purchase-order headers in different layouts:

* UBS sends ``RPOH_*`` columns, compact ``yyyyMMdd`` dates and only a vendor
  id; vendor attributes come from the vendor master (exact-text id match,
  unknown vendors dropped, a duplicated id giving two rows).
* WBS sends canonical names, ``MMyyyy`` dates (first of the month) and its own
  vendor attributes, with the ZIP code as text that becomes a number.

A feed is described as data (``FeedSpec``): its date format, its rename map,
its flag and whether it looks vendors up. The transforms are pure
``DataFrame -> DataFrame`` steps that run on static tables and on streams.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions import plain_digits_to_long, parse_mmyyyy, parse_yyyymmdd
from strata.operators.joins import lookup_join

# The canonical purchase-order header: column names and types, in order.
CANONICAL_COLUMNS = [
    ("PONumber", "string"), ("VendorAcctNumber", "string"), ("BuyerCode", "string"),
    ("ReceivedDate", "date"), ("VendorInvNumber", "string"), ("WarehouseOfVendor", "string"),
    ("VendorShipDate", "date"), ("ShippedPallets", "string"), ("ShippedCubes", "string"),
    ("ShippedWeight", "string"), ("ShippedCases", "string"), ("VendorName", "string"),
    ("VendorAddress", "string"), ("VendorCity", "string"), ("VendorState", "string"),
    ("VendorZip", "bigint"), ("VendorRoute", "string"), ("SOURCE_FLAG", "string"),
]
CANONICAL_NAMES = [c for c, _ in CANONICAL_COLUMNS]
VENDOR_COLUMNS = ["VendorId", "VendorName", "VendorAddress", "VendorCity", "VendorState",
                  "VendorZip", "VendorRoute"]

# UBS landing columns, in file order.
UBS_COLUMNS = ["RPOH_NUM", "RPOH_VEN", "RPOH_BUY", "RPOH_RCVDAT", "RPOH_VENINV", "RPOH_WHSNAM",
               "RPOH_SHPDAT", "RPOH_PALLETS_1", "RPOH_CUBE_1", "RPOH_WEIGHT_1", "RPOH_CASES_1"]
# UBS names mapped to canonical names.
UBS_RENAMES = {
    "RPOH_NUM": "PONumber", "RPOH_VEN": "VendorAcctNumber", "RPOH_BUY": "BuyerCode",
    "RPOH_RCVDAT": "ReceivedDate", "RPOH_VENINV": "VendorInvNumber",
    "RPOH_WHSNAM": "WarehouseOfVendor", "RPOH_SHPDAT": "VendorShipDate",
    "RPOH_PALLETS_1": "ShippedPallets", "RPOH_CUBE_1": "ShippedCubes",
    "RPOH_WEIGHT_1": "ShippedWeight", "RPOH_CASES_1": "ShippedCases",
}
# WBS landing columns: the first 17 canonical columns.
WBS_COLUMNS = CANONICAL_NAMES[:17]


@dataclass(frozen=True)
class FeedSpec:
    """Everything that differs between purchase-order feeds."""

    name: str
    flag: str
    columns: list[str]
    date_columns: tuple[str, str]
    date_format: str
    renames: dict[str, str] = field(default_factory=dict)
    vendor_key: str | None = None
    zip_column: str | None = None

    def parse_date(self, c):
        return parse_yyyymmdd(c) if self.date_format == "yyyyMMdd" else parse_mmyyyy(c)


UBS = FeedSpec(name="ubs", flag="UBS", columns=UBS_COLUMNS,
               date_columns=("RPOH_RCVDAT", "RPOH_SHPDAT"), date_format="yyyyMMdd",
               renames=UBS_RENAMES, vendor_key="RPOH_VEN")
WBS = FeedSpec(name="wbs", flag="WBS", columns=WBS_COLUMNS,
               date_columns=("ReceivedDate", "VendorShipDate"), date_format="MMyyyy",
               zip_column="VendorZip")
FEEDS = {"ubs": UBS, "wbs": WBS}


def canonical_schema() -> StructType:
    return StructType.fromDDL(", ".join(f"{c} {t}" for c, t in CANONICAL_COLUMNS))


def vendor_master(vendors: DataFrame) -> DataFrame:
    """Vendor master rows without the rescued-text column."""
    return vendors.select(*VENDOR_COLUMNS)


def silver(bronze: DataFrame, feed: FeedSpec, vendors: DataFrame | None = None) -> DataFrame:
    """Parse the feed's dates, tag it, cast the ZIP code or add the vendor.

    Columns keep their bronze order; the parsed columns replace the text ones.
    """
    replaced = {c: feed.parse_date(F.col(c)) for c in feed.date_columns}
    if feed.zip_column:
        replaced[feed.zip_column] = plain_digits_to_long(F.col(feed.zip_column))
    df = bronze.select(*feed.columns).withColumns(replaced).withColumn(
        "SOURCE_FLAG", F.lit(feed.flag))
    if feed.vendor_key:
        if vendors is None:
            raise ValueError(f"feed {feed.name} needs the vendor master")
        master = vendor_master(vendors)
        df = lookup_join(df, master, F.col(feed.vendor_key), master["VendorId"], "inner")
    return df


def gold(silver_rows: DataFrame, feed: FeedSpec) -> DataFrame:
    """Conform silver rows to the 18 canonical columns, in canonical order."""
    renamed = [F.col(src).alias(dst) for src, dst in feed.renames.items()]
    kept = [c for c in silver_rows.columns if c not in feed.renames]
    df = silver_rows.select(*renamed, *kept) if feed.renames else silver_rows
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in CANONICAL_COLUMNS])


def check_canonical(df: DataFrame) -> None:
    """Fail before starting a writer whose rows do not fit the canonical header."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if got != CANONICAL_COLUMNS:
        raise ValueError(f"columns {got} do not match the canonical header")


def header(ubs_bronze: DataFrame, wbs_bronze: DataFrame, vendors: DataFrame) -> DataFrame:
    """The canonical header over both feeds, duplicates kept."""
    return gold(silver(ubs_bronze, UBS, vendors), UBS).unionByName(
        gold(silver(wbs_bronze, WBS), WBS))
