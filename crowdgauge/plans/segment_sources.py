"""Data quality checks and membership history for segment source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.functions.segments import DEFAULT_SEGMENTS
from crowdgauge.operators import segment_quality
from crowdgauge.operators.history import upsert_deliveries
from crowdgauge.operators.parsing import (
    filter_valid_rows,
    check_segment_lines,
    check_view_ids,
)
from crowdgauge.plans.records import load_segment_lines
from crowdgauge.sources.scratch import resolve_output_folder
from crowdgauge.sources.tables import read_table
from crowdgauge.sources.versioned import VersionedTable


def segment_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines, non-canonical keys, unknown codes and conflicting keys per segment file."""
    return segment_quality.audit_files(
        check_segment_lines(read_table(spark, data_dir, "segment_lines"))
    )


def segment_file_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much id-only traffic matches the segment files, and how much differs only in key formatting."""
    valid_ids = filter_valid_rows(
        check_view_ids(read_table(spark, data_dir, "id_messages"))
    )
    return segment_quality.compute_match_rate(
        valid_ids,
        filter_valid_rows(
            check_segment_lines(read_table(spark, data_dir, "segment_lines"))
        ),
    )


def declared_vs_profile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the segments declared in views with those in user profiles."""
    views = read_table(spark, data_dir, "page_views")
    profiles = read_table(spark, data_dir, "user_profiles")
    return segment_quality.compare_with_profiles(views, profiles, DEFAULT_SEGMENTS)


def segment_history(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Build each segment's membership history (SCD Type 2), with one row per key and continuous membership interval.

    Upserts the deliveries into `history` one at a time. Malformed lines are quarantined in `segments`, or fail
    the job if `strict` is set.
    """
    folder = resolve_output_folder(spark, output)
    history = VersionedTable(spark, f"{folder}/history", keep=2)
    segment_rows = load_segment_lines(
        read_table(spark, data_dir, "segment_lines"), folder, strict
    )
    upsert_deliveries(history, segment_rows, DEFAULT_SEGMENTS)
    return history.read()
