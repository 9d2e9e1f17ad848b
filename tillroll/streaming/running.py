"""Run a streaming job indefinitely or until all available data is processed."""

import logging
import threading
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)

log = logging.getLogger(__name__)

# Timeout for receiving the final progress events after a query terminates.
REPORT_INTERVAL_SECONDS = 60


@dataclass(frozen=True)
class StreamJob:
    """An unstarted streaming query and a reader for its output table.

    Jobs that reject records store the counts in ``set_aside``, keyed by batch ID and then by reason.
    """

    session: SparkSession
    writer: DataStreamWriter
    checkpoint_path: str
    read: Callable[[SparkSession], DataFrame]
    set_aside: dict[int, dict[str, int]] = field(default_factory=dict)

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query, e.g. with ``processingTime="1 minute"``. Log dropped row counts per batch."""
        return self._start(_Tally(self), trigger or {"processingTime": "0 seconds"})

    def catch_up(self) -> Counter:
        """Process all data received since the last run, then stop. Return dropped row counts by reason."""
        listener = _Tally(self)
        query = self._start(listener, {"availableNow": True})
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not listener.ended.wait(REPORT_INTERVAL_SECONDS):
            log.warning(
                "Spark has not reported on all batches, so the counts may be short."
            )
        return listener.counts

    def _start(self, listener: "_Tally", trigger: dict) -> StreamingQuery:
        writer = self.writer.trigger(**trigger).queryName(listener.query_name)
        self.session.streams.addListener(listener)
        return writer.option("checkpointLocation", self.checkpoint_path).start()


class _Tally(StreamingQueryListener):
    """Listener that sums dropped row counts over a run, since a query retains only its recent progress."""

    def __init__(self, job: StreamJob):
        self.job = job
        self.query_name = f"tillroll_{uuid.uuid4().hex}"
        self.run_id = None
        self.counts = Counter()
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.query_name:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.runId == self.run_id:
            n_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if counts := +Counter(
                self.job.set_aside.pop(progress.batchId, {}), behind_watermark=n_dropped
            ):
                log.warning("Batch %d left out: %s", progress.batchId, dict(counts))
            self.counts += counts

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.job.session.streams.removeListener(self)
            self.ended.set()
