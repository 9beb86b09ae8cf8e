"""Kafka and file-based message streams, normalized to `MESSAGE_SCHEMA`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from crowdgauge.functions.periods import to_utc_ntz
from crowdgauge.sources.tables import MESSAGE_SCHEMA

VIEW_TOPIC = "site_views"

# The columns that identify a message.
POSITION_COLUMNS = ("topic", "partition_no", "msg_offset")

# Process a file backlog in batches of this size to limit the work lost in a crash.
MAX_BATCH_BYTES = 64 * 2**30


def parse_topic_names(topics: str) -> list[str]:
    """Parse a comma-separated list of topic names."""
    names = [name.strip() for name in topics.split(",") if name.strip()]
    if not names:
        raise ValueError("Name at least one topic")
    return names


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet folder or file, oldest files first.

    Each batch contains one or more whole files. With no size limit, it includes all available files.
    """
    reader = _create_file_stream_reader(spark, max_batch_bytes).schema(schema)
    # The file source rejects a single-file path, but accepts a glob that matches only that file.
    return reader.parquet(f"{path[:-1]}[t]" if path.endswith(".parquet") else path)


def read_message_folder(
    spark: SparkSession,
    path: str,
    topics: str | None,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream messages from Parquet files, optionally filtered by topic."""
    return filter_by_topics(
        stream_parquet(spark, path, MESSAGE_SCHEMA, max_batch_bytes), topics
    )


def filter_by_topics(messages: DataFrame, topics: str | None) -> DataFrame:
    """Filter messages to the given topics, or return all messages if `topics` is None."""
    return (
        messages
        if topics is None
        else messages.filter(col("topic").isin(parse_topic_names(topics)))
    )


def read_line_folder(
    spark: SparkSession,
    path: str,
    topic: str = VIEW_TOPIC,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream text files with one payload per line, using the file modification time as `received_at`."""
    return (
        _create_file_stream_reader(spark, max_batch_bytes)
        .text(path)
        .select(
            lit(topic).alias("topic"),
            lit(None).cast("int").alias("partition_no"),
            lit(None).cast("bigint").alias("msg_offset"),
            to_utc_ntz("_metadata.file_modification_time").alias("received_at"),
            lit(None).cast("string").alias("msg_key"),
            col("value").alias("payload"),
        )
    )


def kafka_options(
    brokers: str, topics: str, backlog: bool = False, **options: str
) -> dict[str, str]:
    """Build Kafka source options. New jobs start at the earliest offset if `backlog` is set, else the latest."""
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(parse_topic_names(topics)),
        "startingOffsets": "earliest" if backlog else "latest",
        **options,
    }


def read_kafka(
    spark: SparkSession,
    brokers: str,
    topics: str,
    backlog: bool = False,
    **options: str,
) -> DataFrame:
    """Subscribe to Kafka topics. Requires Spark's Kafka connector and forwards `options` to it."""
    reader = spark.readStream.format("kafka").options(
        **kafka_options(brokers, topics, backlog, **options)
    )
    return decode_kafka_records(reader.load())


def decode_kafka_records(records: DataFrame) -> DataFrame:
    """Convert raw Kafka records to `MESSAGE_SCHEMA`."""
    return records.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        to_utc_ntz("timestamp").alias("received_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )


def publish_lines(lines: DataFrame, brokers: str, topic: str) -> None:
    """Publish each `line` to a topic with at-least-once delivery. Requires Spark's Kafka connector."""
    writer = lines.select(col("line").alias("value")).write.format("kafka")
    writer.option("kafka.bootstrap.servers", brokers).option("topic", topic).save()


def _create_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int | None
) -> DataStreamReader:
    # By default, Spark skips late-arriving files dated more than a week before the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )
