"""Start and resume streaming jobs that keep their offsets, state and results in one output directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crowdgauge.sources.files import Folder

# Trigger `interval` values: run a batch every second until stopped, or process the available data and stop.
EVERY_SECOND = "1 second"
BACKLOG = None

# Default Spark configuration for streaming jobs. Values set on the session take precedence.
STREAM_DEFAULTS = {
    # Keep per-user state off-heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Results are written as they change, so no-data micro-batches have nothing to flush.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Batches are cached too briefly for compression to pay off.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

_SETTINGS_LOCK = Lock()


class StateMismatchError(RuntimeError):
    """Raised when the checkpoint is inconsistent with the stored results."""


def start_stream(
    df: DataFrame,
    output: str,
    handle_batch: Callable[[DataFrame, int], None],
    is_stored: Callable[[int], bool],
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a query that passes each micro-batch, or its updated aggregates, to `handle_batch`.

    Spark commits a batch only after the handler returns, so the handler may receive the same batch twice.
    `is_stored` reports whether a batch's results have been written, and is validated against the checkpoint.
    """
    _check_resumable(Folder(df.sparkSession, f"{output}/checkpoint"), is_stored)
    return start_writer(
        df.writeStream.outputMode("update").foreachBatch(handle_batch),
        df,
        output,
        interval,
    )


def start_writer(
    writer: DataStreamWriter, df: DataFrame, output: str, interval: str | None
) -> StreamingQuery:
    """Start a stream writer for `df`, with its checkpoint in the output directory."""
    configured_writer = (
        writer.trigger(availableNow=True)
        if interval is BACKLOG
        else writer.trigger(processingTime=interval)
    )
    with _SETTINGS_LOCK, _stream_defaults(df.sparkSession):
        return configured_writer.option(
            "checkpointLocation", f"{output}/checkpoint"
        ).start()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for use in `timestamp_ntz` columns."""
    return datetime.now(UTC).replace(tzinfo=None)


def _check_resumable(checkpoint: Folder, is_stored: Callable[[int], bool]) -> None:
    last_committed, last_started = (
        max(
            (int(name) for name in checkpoint.names(log_dir) if name.isdigit()),
            default=-1,
        )
        for log_dir in ("commits", "offsets")
    )
    if last_committed >= 0 and not is_stored(last_committed):
        raise StateMismatchError(
            f"{checkpoint.path} is at batch {last_committed}, but that batch's state is missing"
        )
    if is_stored(last_started + 1):
        raise StateMismatchError(
            f"Batch {last_started + 1} is already stored, but {checkpoint.path} does not know it"
        )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the defaults. A query copies the session config on start, so they can be unset right after."""
    unset_keys = [key for key in STREAM_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STREAM_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
