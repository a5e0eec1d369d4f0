"""Purchase-order feeds as chained streams: landing -> bronze -> silver -> gold.

Every location follows from a root folder and the feed name, so a new feed
needs a ``FeedSpec`` and no new code:

    <root>/landing/<feed>/              files as they arrive
    <root>/bronze/<feed>/               every column as text
    <root>/silver/<feed>/               parsed, tagged (and vendor-enriched)
    <root>/gold/po_header/<feed>/       canonical 18 columns
    <root>/_schemas/<feed>              the discovered bronze schema
    <root>/_checkpoints/<layer>/<feed>  one checkpoint per layer and feed

Both feeds belong to one logical gold table, ``po_header``. Two streams must
not share one file-sink folder: the sink's commit log is keyed by batch
number, so one writer's batch 0 would hide the other's. Each feed therefore
owns a sub-folder with its own log, and readers union the committed rows of
all feeds (``read_po_header``). Each feed starts and stops on its own.

Frequent runs leave many small gold files. ``compact_gold`` rewrites them into few
and records which ones that replaces; the sink and its log stay untouched, so the
feeds go on from their checkpoints.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.sinks import append_stream_to_path, write_manifest, write_single_file
from strata.plans import purchase_orders as po
from strata.sources.csv import (DEFAULT_DIALECT, INGEST_COLUMNS, RESCUED_COLUMN, CsvDialect, grow_schema, stored_schema,
                                stream_csv)
from strata.sources.files import read_text_file
from strata.sources.tables import snapshot, stream_path
from strata.streaming.runner import await_caught_up

GOLD_TABLE = "po_header"


@dataclass(frozen=True)
class FeedLayout:
    root: str
    feed: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def landing(self) -> str:
        return self._p("landing", self.feed)

    @property
    def bronze(self) -> str:
        return self._p("bronze", self.feed)

    @property
    def silver(self) -> str:
        return self._p("silver", self.feed)

    @property
    def gold(self) -> str:
        return self._p("gold", GOLD_TABLE, self.feed)

    @property
    def compacted(self) -> str:
        return self._p("gold", GOLD_TABLE, "compacted", self.feed)

    @property
    def schema_file(self) -> str:
        return self._p("_schemas", self.feed)

    def checkpoint(self, layer: str) -> str:
        return self._p("_checkpoints", layer, self.feed)


def gold_root(root: str) -> str:
    return f"{root.rstrip('/')}/gold/{GOLD_TABLE}"


def manifest_location(root: str) -> str:
    return f"{gold_root(root)}/_symlink_format_manifest"


def _spec(feed: str | po.FeedSpec) -> po.FeedSpec:
    return feed if isinstance(feed, po.FeedSpec) else po.FEEDS[feed]


def start_bronze(spark: SparkSession, root: str, feed: str | po.FeedSpec, *,
                 available_now: bool = True, processing_time: str | None = None,
                 dialect: CsvDialect = DEFAULT_DIALECT,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream new landing files into bronze, every column as text.

    Column names are discovered from the headers once and stored; types are
    never inferred, so codes such as '012023' keep their leading zeros. A file
    with a column that the stored schema lacks stops the stream; ``run_feed``
    then adds the column and goes on. A damaged line is kept in ``_rescued_data``,
    with nothing in the feed's columns; ``_source_file`` names every row's file.
    """
    spec = _spec(feed)
    layout = FeedLayout(root, spec.name)
    schema = stored_schema(spark, layout.landing, layout.schema_file, dialect)
    stream = stream_csv(spark, layout.landing, schema, dialect=dialect, grow=True,
                        max_files_per_trigger=max_files_per_trigger)
    return append_stream_to_path(stream, layout.bronze, layout.checkpoint("bronze"),
                                 available_now=available_now, processing_time=processing_time,
                                 query_name=f"bronze_{spec.name}")


def stream_bronze(spark: SparkSession, layout: FeedLayout, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a feed's bronze rows with the feed's own columns; damaged lines stay in bronze for their repair."""
    rows = stream_path(spark, layout.bronze, snapshot(spark, layout.bronze).schema, max_files_per_trigger=max_files_per_trigger)
    sound = rows.where(F.col(RESCUED_COLUMN).isNull()) if RESCUED_COLUMN in rows.columns else rows
    return sound.drop(*INGEST_COLUMNS)


def start_silver(spark: SparkSession, root: str, feed: str | po.FeedSpec,
                 vendors: DataFrame | None = None, *, available_now: bool = True,
                 processing_time: str | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream bronze rows into silver: dates parsed, feed tagged, vendor joined.

    The vendor master is read when the query starts; caught-up runs therefore
    see the master as of each run. Rows already written are never revised.
    """
    spec = _spec(feed)
    layout = FeedLayout(root, spec.name)
    out = po.silver(stream_bronze(spark, layout, max_files_per_trigger), spec, vendors)
    return append_stream_to_path(out, layout.silver, layout.checkpoint("silver"),
                                 available_now=available_now, processing_time=processing_time,
                                 query_name=f"silver_{spec.name}")


def start_gold(spark: SparkSession, root: str, feed: str | po.FeedSpec, *,
               available_now: bool = True, processing_time: str | None = None,
               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream silver rows, conformed to the canonical header, into this feed's
    part of the gold table. The schema is checked before the query starts."""
    spec = _spec(feed)
    layout = FeedLayout(root, spec.name)
    silver_schema = snapshot(spark, layout.silver).schema
    rows = stream_path(spark, layout.silver, silver_schema, max_files_per_trigger=max_files_per_trigger)
    out = po.gold(rows, spec)
    po.check_canonical(out)
    return append_stream_to_path(out, layout.gold, layout.checkpoint("gold"),
                                 available_now=available_now, processing_time=processing_time,
                                 query_name=f"gold_{spec.name}")


def run_bronze(spark: SparkSession, root: str, feed: str | po.FeedSpec,
               max_files_per_trigger: int | None = None) -> None:
    """Catch bronze up, adding columns that new files bring to the stored schema."""
    while True:
        try:
            await_caught_up(start_bronze(spark, root, feed, max_files_per_trigger=max_files_per_trigger))
            return
        except StreamingQueryException as failure:
            if not grow_schema(spark, FeedLayout(root, _spec(feed).name).schema_file, failure):
                raise


def run_feeds(spark: SparkSession, root: str, vendors: Callable[[], DataFrame] | None = None,
              feeds: tuple[str, ...] = ("ubs", "wbs"), max_files_per_trigger: int | None = None) -> None:
    """Carry several feeds to gold side by side; they share no table."""
    with ThreadPoolExecutor(len(feeds)) as pool:
        runs = [pool.submit(run_feed, spark, root, feed, vendors, max_files_per_trigger) for feed in feeds]
        for run in runs:
            run.result()


def run_feed(spark: SparkSession, root: str, feed: str | po.FeedSpec,
             vendors: Callable[[], DataFrame] | None = None,
             max_files_per_trigger: int | None = None) -> None:
    """Carry a feed from landing to gold and stop once caught up.

    The layers run in order, each from its own checkpoint, so a rerun with no
    new files appends nothing and an interrupted run resumes where it stopped.
    ``vendors`` is called before the silver layer runs (dimensions before
    facts), so each run sees the current master.
    """
    spec = _spec(feed)
    run_bronze(spark, root, spec, max_files_per_trigger)
    master = vendors() if (spec.vendor_key and vendors) else None
    await_caught_up(start_silver(spark, root, spec, master, max_files_per_trigger=max_files_per_trigger))
    await_caught_up(start_gold(spark, root, spec, max_files_per_trigger=max_files_per_trigger))


def start_feed(spark: SparkSession, root: str, feed: str | po.FeedSpec,
               vendors: DataFrame | None = None,
               processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the three layers of a feed as continuously running queries.

    Each downstream layer needs its upstream folder to exist, so the first
    start of a new feed should be a caught-up run.
    """
    spec = _spec(feed)
    kw = {"available_now": False, "processing_time": processing_time}
    return [start_bronze(spark, root, spec, **kw),
            start_silver(spark, root, spec, vendors, **kw),
            start_gold(spark, root, spec, **kw)]


def read_po_header(spark: SparkSession, root: str,
                   feeds: tuple[str, ...] = ("ubs", "wbs")) -> DataFrame:
    """Committed rows of the gold table: the union of every feed's sink.

    Each sink folder is read through its own commit log, so files of failed
    or unfinished batches are never visible. A feed with no gold yet adds no
    rows.
    """
    parts = [p for f in feeds for p in _gold_scans(spark, FeedLayout(root, f))]
    if not parts:
        return spark.createDataFrame([], po.canonical_schema())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _committed(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first commit; other faults are raised."""
    try:
        return snapshot(spark, path).select(*po.CANONICAL_NAMES)
    except AnalysisException as failure:
        if failure.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _files(scan: DataFrame) -> list[str]:
    return [unquote(f) for f in scan.inputFiles()]


def _compaction(spark: SparkSession, layout: FeedLayout) -> dict:
    """The folder of a feed's compacted rows, and the gold files that it replaces."""
    text = read_text_file(spark, f"{layout.compacted}/current")
    return json.loads(text) if text else {"rows": None, "replaced": []}


def _gold_scans(spark: SparkSession, layout: FeedLayout) -> list[DataFrame]:
    """Direct scans that make up a feed's gold: compacted files, and those added since."""
    committed, state = _committed(spark, layout.gold), _compaction(spark, layout)
    if committed is None or state["rows"] is None:
        return [] if committed is None else [committed]
    # File names only, as many as Spark's own listing of the table holds.
    added = sorted({*_files(committed)} - {*state["replaced"]})
    newer = [spark.read.option("basePath", layout.gold).parquet(*added)] if added else []
    return [s.select(*po.CANONICAL_NAMES) for s in (spark.read.parquet(state["rows"]), *newer)]


def compact_gold(spark: SparkSession, root: str, feeds: tuple[str, ...] = ("ubs", "wbs")) -> None:
    """Rewrite each feed's gold rows into few files of Spark's advised partition size.

    Readers change over when the record of replaced files is replaced, in one
    step; a compaction that fails before leaves the table as it was. The old files
    stay for readers of older manifests. Publish the manifest again afterwards.
    """
    for layout in (FeedLayout(root, feed) for feed in feeds):
        scans, replaced = _gold_scans(spark, layout), _compaction(spark, layout)
        if not scans:
            continue
        folder = f"{layout.compacted}/rows-{uuid.uuid4().hex}"
        rows = scans[0] if len(scans) == 1 else scans[0].unionByName(scans[1])
        rows.hint("rebalance").write.parquet(folder)
        read = scans if replaced["rows"] is None else scans[1:]
        state = {"rows": folder, "replaced": replaced["replaced"] + [f for s in read for f in _files(s)]}
        write_single_file(spark.createDataFrame([(json.dumps(state),)], "value string"), layout.compacted, "current")


def publish_manifest(spark: SparkSession, root: str,
                     feeds: tuple[str, ...] = ("ubs", "wbs")) -> str:
    """Write the list of committed gold data files of every feed, replacing
    the previous list; returns the manifest location."""
    scans = [p for f in feeds for p in _gold_scans(spark, FeedLayout(root, f))]
    location = manifest_location(root)
    write_manifest(scans, location)
    return location
