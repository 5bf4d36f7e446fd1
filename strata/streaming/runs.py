"""Follow job runs while their polls stream in, and report each one once, when it closes.

A run closes with its first poll in a final state, or when it falls silent. Its open
times are kept in Spark's state store and the clock is the stream's watermark, so no
stored poll is read again and a restart goes on where the checkpoint stands.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from strata.operators.runs import FAILURE_STATES, SUCCESS_STATES

OUTCOMES = ({state: "failure" for states in FAILURE_STATES.values() for state in states}
            | {state: "success" for states in SUCCESS_STATES.values() for state in states})

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _timer(last: int | None) -> int | None:
    """The watermark, in milliseconds, that shows a run to be silent since its last poll."""
    return None if last is None else last // 1000 + 1


class RunWatcher(StatefulProcessor):
    """Times are microseconds since 1970. A closed run keeps a state without times, so its later polls are known."""

    def __init__(self, silence: int):
        self.silence = silence

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.run = handle.getValueState("run", "first long, last long, state string")

    def _close(self, key: tuple, outcome: str, first: int, last: int, state: str) -> Row:
        self.run.update((None, None, None))
        return Row(run_id=key[0], outcome=outcome, state=state, last=last, seconds=(last - first) / 1e6)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = self.run.exists()
        first, last, state = self.run.get() if known else (None, None, None)
        if known and last is None:
            return
        timer = _timer(last)
        for row in sorted(rows, key=lambda r: (r.at, r.state)):
            if last is not None and row.at - last > self.silence:
                closed = self._close(key, "silent", first, last, state)
            else:
                first, last, state = row.at if first is None else first, row.at, row.state
                if state not in OUTCOMES:
                    continue
                closed = self._close(key, OUTCOMES[state], first, last, state)
            if timer is not None:
                self.handle.deleteTimer(timer)
            yield closed
            return
        self.run.update((first, last, state))
        if timer != _timer(last):
            if timer is not None:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(_timer(last))

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        """The watermark, which lies the allowed silence behind the newest poll of all runs, has passed the run's last poll."""
        first, last, state = self.run.get()
        yield self._close(key, "silent", first, last, state)


def watch_runs(polls: DataFrame, out_dir: str, checkpoint: str, silent_minutes: int = 10, available_now: bool = True) -> StreamingQuery:
    """Start the stream; each closed run is appended to the Parquet table ``out_dir`` once.

    ``polls`` streams ``run_id``, ``ts`` and ``state`` in ascending time, in any split. A
    run falls silent after more than ``silent_minutes`` without a poll, by the newest
    poll of all runs, compared in milliseconds at the end of the stream. Polls of a
    closed run change nothing. One micro-batch's polls of one run fit into a task.
    """
    spark = polls.sparkSession
    watched = (polls.select("run_id", "ts", F.unix_micros("ts").alias("at"), "state").withWatermark("ts", f"{silent_minutes} minutes")
               .groupBy("run_id").transformWithState(RunWatcher(silent_minutes * 60_000_000), "run_id string, outcome string, state string, last long, seconds double",
                                                     "append", "eventTime"))
    closed = watched.select("run_id", "outcome", "state", F.timestamp_micros("last").alias("last_ts"), "seconds")
    writer = closed.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)
