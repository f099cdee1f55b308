"""A persistent log of each stream's per-batch metrics, which can be read while the stream runs."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import listener

from cropledger.sources.journal import Journal
from cropledger.sources.output import Output

PROGRESS_SCHEMA = """
    batch_id bigint, started_at timestamp, seconds double, input_rows bigint,
    state_rows bigint, state_rows_updated bigint"""

# Spark notifies listeners asynchronously, so wait up to this long for a query's final events.
_WAIT_TIMEOUT_SECONDS = 30


class ProgressRecorder(listener.StreamingQueryListener):
    """Adds an entry to ``journal`` for each completed batch of the query named ``query_name``."""

    def __init__(self, journal: Journal, query_name: str):
        self._journal = journal
        self._query_name = query_name
        self._run_id: uuid.UUID | None = None
        self._ended = Event()

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if event.name == self._query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = json.loads(event.progress.json)
        if (
            event.progress.runId == self._run_id
            and "addBatch" in progress["durationMs"]
        ):
            entry = {
                "batch_id": progress["batchId"],
                "started_at": progress["timestamp"],
                "seconds": progress["durationMs"]["triggerExecution"] / 1000,
                "input_rows": progress["numInputRows"],
                "state_rows": sum(
                    state["numRowsTotal"] for state in progress["stateOperators"]
                ),
                "state_rows_updated": sum(
                    state["numRowsUpdated"] for state in progress["stateOperators"]
                ),
            }
            self._journal.add(progress["batchId"], entry)

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._ended.set()

    def wait(self) -> None:
        """Block until all batches of the stopped query are recorded, or the timeout expires."""
        if self._run_id:
            self._ended.wait(_WAIT_TIMEOUT_SECONDS)


@contextmanager
def recording_progress(output: Output, name: str) -> Iterator[str]:
    """Yield a unique name for a query started inside the block, and log that query's progress under ``name``."""
    query_name = f"{name}_{uuid.uuid4().hex}"
    recorder = ProgressRecorder(output.journal(f"progress/{name}"), query_name)
    output.spark.streams.addListener(recorder)
    try:
        yield query_name
    finally:
        recorder.wait()
        output.spark.streams.removeListener(recorder)


def read_progress(output: Output, name: str) -> DataFrame:
    """Return Spark's progress metrics for each completed batch of the stream ``name``, across all runs.

    ``input_rows`` counts a row every time it is read. The log is for best-effort monitoring: an entry
    may be missing if the process is killed just after its batch completes.
    """
    return output.journal(f"progress/{name}").read(PROGRESS_SCHEMA)
