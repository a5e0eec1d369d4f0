"""Running streaming queries: until caught up, or until stopped.

Two modes serve every flow:

* caught-up runs (``availableNow``): process every landed file, commit, stop.
  Repeated runs are incremental refreshes; an idle run appends nothing.
* continuous runs: the query keeps running and picks up files as they land,
  until ``stop_all`` is called.
"""

from __future__ import annotations

import threading
from collections import defaultdict

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


def await_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish; re-raise its failure."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not catch up in {timeout_s}s")
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def stop_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


class MetricsCollector(StreamingQueryListener):
    """Gathers what streams observe under one name, batch by batch as they finish.

    Spark keeps only the latest progress reports of a query, so a long run has to
    be listened to. Use it as a context manager around the run.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self._seen: dict[tuple[str, int], dict] = {}
        self._ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def __enter__(self) -> MetricsCollector:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        metrics = event.progress.observedMetrics.get(self.name)
        if metrics is not None:
            self._seen[str(event.progress.runId), event.progress.batchId] = metrics.asDict()

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def batches(self, query: StreamingQuery, timeout_s: float = 60) -> list[dict]:
        """The metrics of every batch of a finished query, oldest first."""
        # Reports arrive in order, so the last one precedes the end of the query.
        if not self._ended[str(query.runId)].wait(timeout_s):
            raise TimeoutError(f"the reports of stream {query.name or query.id} did not arrive")
        return [{"batch_id": batch, **metrics} for (run, batch), metrics in sorted(self._seen.items())
                if run == str(query.runId)]
