"""Jobs that parse raw lines into typed tables and serialize tables back to lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, to_json, when

from crowdgauge.functions.segments import DEFAULT_SEGMENTS
from crowdgauge.operators import parsing
from crowdgauge.operators.rules import explode_by_segment
from crowdgauge.sources.messages import POSITION_COLUMNS, VIEW_TOPIC, filter_by_topics
from crowdgauge.sources.scratch import resolve_output_folder
from crowdgauge.sources.tables import read_table
from crowdgauge.sources.text import read_segment_files
from crowdgauge.sources.versioned import load, overwrite_table

ACCEPTED, REJECTED = "accepted", "rejected"


def message_values(
    spark: SparkSession, data_dir: str, topics: str = VIEW_TOPIC
) -> DataFrame:
    """Return the message payloads for the given topics, without the broker's keys, partitions and offsets."""
    return filter_by_topics(
        read_table(spark, data_dir, "view_messages"), topics
    ).select("payload")


def parse_views(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse raw view messages into a typed table and write it to `views`.

    Malformed messages are dropped, or fail the job if `strict` is set.
    """
    views = parsing.filter_valid_rows(
        parsing.check_views(read_table(spark, data_dir, "view_messages")), strict
    )
    typed_views = views.select(
        *POSITION_COLUMNS, "asset_id", "user_id", "age_band", "gender", "ts_raw"
    )
    return overwrite_table(typed_views, f"{resolve_output_folder(spark, output)}/views")


def quarantine_view_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed view messages with their rejection reason, so that they can be repaired.

    Writes the messages to `quarantine` and the count per reason to `reasons`.
    """
    folder = resolve_output_folder(spark, output)
    malformed = parsing.rejected(
        parsing.check_views(read_table(spark, data_dir, "view_messages"))
    )
    quarantined = overwrite_table(
        malformed.select(*POSITION_COLUMNS, "payload", "reason"), f"{folder}/quarantine"
    )
    overwrite_table(
        quarantined.groupBy("reason").agg(count("*").alias("messages")),
        f"{folder}/reasons",
    )
    return quarantined


def parse_view_ids(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse id-only messages into a string key for probing filters and a numeric id for counting users.

    Writes `ids`. Malformed messages go to its "rejected" partition, or fail the job if `strict` is set.
    """
    validated_df = parsing.check_view_ids(read_table(spark, data_dir, "id_messages"))
    path = f"{resolve_output_folder(spark, output)}/ids"
    return write_validated_rows(
        validated_df,
        path,
        [*POSITION_COLUMNS, "user_key", "user_id"],
        raw="payload",
        strict=strict,
    )


def parse_segments(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the provider's segment files into a typed table, preserving field values verbatim.

    Equivalent to `load_segment_files` for files whose raw lines are already in the warehouse.
    """
    valid_rows = load_segment_lines(
        read_table(spark, data_dir, "segment_lines"),
        resolve_output_folder(spark, output),
        strict,
    )
    return valid_rows.select(
        "file_name", col("user_key").alias("user_id"), "age_band", "gender"
    )


def load_segment_files(
    spark: SparkSession, files: str | list[str], output: str, strict: bool = False
) -> DataFrame:
    """Read segment files as headerless, unquoted text, and pass them to `load_segment_lines`."""
    return load_segment_lines(read_segment_files(spark, files), output, strict)


def load_segment_lines(
    lines: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Parse raw segment file lines, preserving field values verbatim, and return the valid rows.

    Writes `segments`. Malformed lines go to its "rejected" partition, or fail the job if `strict` is set.
    """
    columns = ["file_name", "delivered_on", "user_key", "age_band", "gender"]
    return write_validated_rows(
        parsing.check_segment_lines(lines),
        f"{output}/segments",
        columns,
        raw="line",
        strict=strict,
    )


def filter_segment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each segment's views to `extracts`, partitioned by segment."""
    views = read_table(spark, data_dir, "page_views").filter("user_id IS NOT NULL")
    extracts = explode_by_segment(views, DEFAULT_SEGMENTS).select(
        "segment", "user_id", "asset_id", "received_at"
    )
    return overwrite_table(
        extracts, f"{resolve_output_folder(spark, output)}/extracts", col("segment")
    )


def user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user id of each valid message on the view topic, including duplicates, as input for the counters."""
    return parsing.filter_valid_rows(
        parsing.check_views(message_values(spark, data_dir))
    ).select("user_id")


def write_view_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serialize archived views to the wire format, so that history can be replayed through the streaming jobs.

    Writes text files to `lines`. Views that cannot be encoded go to its "rejected" partition as JSON.
    """
    encoded_df = parsing.encode_views(read_table(spark, data_dir, "page_views"))
    return _export_lines(encoded_df, f"{resolve_output_folder(spark, output)}/lines")


def write_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serialize the user profiles to the segment file format.

    Writes text files to `lines`. Profiles that cannot be encoded go to its "rejected" partition as JSON.
    """
    encoded_df = parsing.encode_segments(read_table(spark, data_dir, "user_profiles"))
    return _export_lines(encoded_df, f"{resolve_output_folder(spark, output)}/lines")


def write_validated_rows(
    validated_df: DataFrame, path: str, columns: list[str], raw: str, strict: bool
) -> DataFrame:
    """Write valid and rejected rows to separate table partitions in one pass, and return the valid rows.

    Rejected rows also retain their `raw` column and rejection `reason`.
    """
    rows = parsing.fail_on_rejects(validated_df) if strict else validated_df
    rejected_raw = when(isnotnull("reason"), col(raw)).alias(raw)
    overwrite_table(
        rows.select(*columns, rejected_raw, "reason"), path, _validation_status()
    )
    return load(validated_df.sparkSession, path, [ACCEPTED]).select(*columns)


def _export_lines(encoded_df: DataFrame, path: str) -> DataFrame:
    row_as_json = to_json(struct(*encoded_df.drop("line").columns))
    lines = encoded_df.select(
        when(isnull("reason"), col("line")).otherwise(row_as_json).alias("line"),
        _validation_status(),
    )
    overwrite_table(lines, path, col("part"), file_format="text")
    return load(encoded_df.sparkSession, path, [ACCEPTED])


def _validation_status() -> Column:
    return when(isnull("reason"), ACCEPTED).otherwise(REJECTED).alias("part")
