"""A streaming-query listener that keeps a progress log table.

Spark calls the listener on the driver for every query start, micro-batch
progress and termination. The listener buffers these small records (one per
micro-batch) and appends them to a Parquet log, the input of the stream-health
reports in ``adpulse.operators.monitoring``.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from adpulse.schemas import PROGRESS_LOG_SCHEMA


class ProgressLogListener(StreamingQueryListener):
    """Append started / progress / terminated events of all queries to ``path``."""

    def __init__(self, spark: SparkSession, path: str, flush_every: int = 100):
        self._spark = spark
        self._path = path
        self._flush_every = flush_every
        self._rows: list[tuple] = []
        self._names: dict[str, str] = {}
        self._lock = threading.Lock()

    def _add(self, row: tuple) -> None:
        with self._lock:
            self._rows.append(row)
            full = len(self._rows) >= self._flush_every
        if full:
            self.flush()

    @staticmethod
    def _now() -> dt.datetime:
        return dt.datetime.now(dt.timezone.utc)

    def onQueryStarted(self, event) -> None:
        qid, rid = str(event.id), str(event.runId)
        self._names[qid] = event.name or qid
        self._add((self._now(), "started", qid, rid, self._names[qid], None, None, None))

    def onQueryProgress(self, event) -> None:
        p = event.progress
        qid = str(p.id)
        self._add((self._now(), "progress", qid, str(p.runId), p.name or self._names.get(qid, qid), p.batchId, p.json, None))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        qid = str(event.id)
        self._add((self._now(), "terminated", qid, str(event.runId), self._names.get(qid, qid), None, None, event.exception))
        self.flush()  # a stopped query may be the last to say anything

    def buffered_kinds(self) -> set[str]:
        """Kinds of the records waiting to be flushed ('started', 'progress', 'terminated')."""
        with self._lock:
            return {r[1] for r in self._rows}

    def flush(self) -> None:
        """Append buffered records to the log; if the write fails, they wait for the next flush."""
        with self._lock:
            rows, self._rows = self._rows, []
        if not rows:
            return
        try:
            self._spark.createDataFrame(rows, PROGRESS_LOG_SCHEMA).write.mode("append").parquet(self._path)
        except Exception:
            with self._lock:
                self._rows = rows + self._rows
            raise
