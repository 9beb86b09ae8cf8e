"""Idempotent streaming sinks: replaying a micro-batch does not duplicate its output."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crowdgauge.operators.upsert import KeyedTable
from crowdgauge.sources.files import Folder
from crowdgauge.sources.versioned import VersionedTable
from crowdgauge.streaming.runner import start_stream

# At one batch per second, a flat layout would exceed per-directory file system limits within weeks.
_BATCHES_PER_GROUP = 10_000

# Callback invoked with a batch's results after they are written, e.g. to display them.
Listener = Callable[[DataFrame], None]


class BatchLog:
    """A Parquet table partitioned by `batch_id`. Batches are committed atomically and are immutable."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.schema = schema

    def holds(self, batch_id: int) -> bool:
        return self._folder.exists(_batch_folder(batch_id))

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch. A replayed batch is not written, but is still evaluated so Spark can commit its state."""
        staging_dir = f"_attempt-{uuid4().hex}"
        target_dir = _batch_folder(batch_id)
        if self.holds(batch_id):
            discard(df)
            return
        df.write.parquet(self._folder / staging_dir)
        self._folder.make(target_dir.split("/")[0])
        self._folder.rename(staging_dir, target_dir)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the `batch_id` column."""
        reader = self._spark.read.schema(
            f"{self.schema}, batch_group bigint, batch_id bigint"
        )
        if not self._folder.exists():
            return reader.parquet().drop("batch_group")
        paths = (
            [self._folder.path]
            if batch_ids is None
            else [self._folder / _batch_folder(i) for i in batch_ids]
        )
        return (
            reader.option("basePath", self._folder.path)
            .parquet(*paths)
            .drop("batch_group")
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._spark.read.schema(self.schema).parquet(
            self._folder / _batch_folder(batch_id)
        )


def _batch_folder(batch_id: int) -> str:
    return f"batch_group={batch_id // _BATCHES_PER_GROUP}/batch_id={batch_id}"


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is already committed, based on the `batch_id` in the table's version metadata."""
    return table.notes().get("batch_id", -1) >= batch_id


def discard(df: DataFrame) -> None:
    """Evaluate a batch with the noop sink. Spark only commits state for batches that have been consumed."""
    df.write.format("noop").mode("append").save()


def start_upserts(
    stream_df: DataFrame,
    table: KeyedTable,
    get_changes: Callable[[DataFrame], DataFrame],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a stream that upserts each micro-batch's changes into the table exactly once."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table.storage, batch_id):
            discard(batch_df)
        else:
            table.upsert(get_changes(batch_df), {"batch_id": batch_id})

    return start_stream(
        stream_df,
        output,
        upsert_batch,
        lambda batch_id: is_batch_committed(table.storage, batch_id),
        interval,
    )
