"""Progress reports of streaming queries, kept beyond the last hundred that a query remembers."""

from __future__ import annotations

from threading import Condition

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


class BatchLog(StreamingQueryListener):
    """Listens while its ``with`` block runs; keeps three numbers per micro-batch that took in records."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._batches: dict[str, dict[int, tuple[int, int]]] = {}
        self._ended: set[str] = set()
        self._change = Condition()

    def __enter__(self) -> "BatchLog":
        self._spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self._spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if p.numInputRows > 0:
            self._batches.setdefault(str(p.runId), {})[p.batchId] = (p.numInputRows, p.durationMs["triggerExecution"])

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def batches(self, query: StreamingQuery, timeout: float = 60) -> list[tuple[int, int, int]]:
        """(batch id, records, milliseconds) of a query that has ended. Reports arrive in order, the end last."""
        run = str(query.runId)
        with self._change:
            if not self._change.wait_for(lambda: run in self._ended, timeout):
                raise TimeoutError(f"the end of streaming query {run} was not reported within {timeout} s")
        return [(batch, *numbers) for batch, numbers in sorted(self._batches.get(run, {}).items())]
