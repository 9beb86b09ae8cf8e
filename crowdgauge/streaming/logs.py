"""Streaming jobs that archive raw messages and log batch timings and sender activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc
from pyspark.sql.streaming import StreamingQuery

from crowdgauge.operators.parsing import check_view_ids
from crowdgauge.sources.constants import constant_table
from crowdgauge.sources.messages import POSITION_COLUMNS
from crowdgauge.sources.tables import MESSAGE_SCHEMA
from crowdgauge.streaming.runner import (
    EVERY_SECOND,
    start_stream,
    start_writer,
    utc_now,
)
from crowdgauge.streaming.sinks import BatchLog, Listener


class MessageArchive:
    """Archives every message exactly once, so counts can be recomputed after broker retention expires."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark, self._output = spark, output
        self.path = f"{output}/messages"

    def start(
        self, messages: DataFrame, interval: str | None = EVERY_SECOND
    ) -> StreamingQuery:
        writer = (
            messages.drop("msg_key")
            .writeStream.format("parquet")
            .partitionBy("partition_no")
        )
        return start_writer(
            writer.option("path", self.path), messages, self._output, interval
        )

    def read(self) -> DataFrame:
        return (
            self._spark.read.schema(MESSAGE_SCHEMA)
            .parquet(self.path)
            .select(*POSITION_COLUMNS, "received_at", "payload")
        )


class BatchTimes:
    """Logs each batch's start time, finish time and record count."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark, self._output = spark, output
        self._log = BatchLog(
            spark,
            f"{output}/batches",
            "started_at timestamp_ntz, finished_at timestamp_ntz, records bigint",
        )

    def start(
        self, messages: DataFrame, interval: str | None = EVERY_SECOND
    ) -> StreamingQuery:
        return start_stream(
            messages.select(), self._output, self._log_batch, self._log.holds, interval
        )

    def read(self) -> DataFrame:
        return self._log.read().select(
            "batch_id", "started_at", "finished_at", "records"
        )

    def _log_batch(self, batch: DataFrame, batch_id: int) -> None:
        started_at = utc_now()
        record_count = batch.count()
        self._log.append(
            batch_id,
            constant_table(
                self._spark, [(started_at, utc_now(), record_count)], self._log.schema
            ),
        )


class SenderLog:
    """Logs each batch's view count per `user_key`. Keys are not normalized, to show what producers actually send.

    `on_batch` receives each batch's counts in descending order of views.
    """

    def __init__(
        self, spark: SparkSession, output: str, on_batch: Listener | None = None
    ) -> None:
        self._output, self._on_batch = output, on_batch
        self._log = BatchLog(spark, f"{output}/views", "user_key string, views bigint")

    def start(
        self, messages: DataFrame, interval: str | None = EVERY_SECOND
    ) -> StreamingQuery:
        user_keys = check_view_ids(messages).select("user_key").dropna()
        return start_stream(
            user_keys, self._output, self._log_batch, self._log.holds, interval
        )

    def per_batch(self) -> DataFrame:
        return self._log.read()

    def read(self) -> DataFrame:
        """Return the total views per key across all batches."""
        return self.per_batch().groupBy("user_key").agg(F.sum("views").alias("views"))

    def _log_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._log.append(
            batch_id, batch.groupBy("user_key").agg(count("*").alias("views"))
        )
        if self._on_batch:
            self._on_batch(
                self._log.read_batch(batch_id).orderBy(desc("views"), "user_key")
            )
