"""Audience reports over archived events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crowdgauge.functions.periods import DAY, HOUR, Grain
from crowdgauge.operators import report, report_text
from crowdgauge.operators.report import EXACT, EXACT_AND_ESTIMATED, ReportSpec
from crowdgauge.sources.scratch import resolve_output_folder
from crowdgauge.sources.tables import read_table
from crowdgauge.sources.versioned import overwrite_table


def store_report(
    events: DataFrame,
    output: str,
    period: Grain = HOUR,
    spec: ReportSpec = EXACT_AND_ESTIMATED,
    *,
    key: str = "user_id",
    time: str = "received_at",
    users: DataFrame | None = None,
    as_text: bool = False,
) -> DataFrame:
    """Write the audience report for any event table to `report`, overwriting previous output.

    `spec` defines the segments and enables exact and approximate counts. With `as_text`, the labelled lines
    are also written to text files in `log`, in order and with a timestamped marker before and after each period.
    """
    report_df = overwrite_table(
        report.audience_report(events, period, spec, key=key, time=time, users=users),
        f"{output}/report",
    )
    if as_text:
        overwrite_table(
            report_text.format_report_log(report_df, spec),
            f"{output}/log",
            file_format="text",
        )
    return report_df


def audience_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly and cumulative unique users and overlap, both exact and estimated, to `report`."""
    return store_report(
        read_table(spark, data_dir, "page_views"), resolve_output_folder(spark, output)
    )


def write_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the exact hourly report as labelled, human-readable lines, and also write them to `log`."""
    views = read_table(spark, data_dir, "page_views")
    hourly_report = store_report(
        views, resolve_output_folder(spark, output), spec=EXACT, as_text=True
    )
    return report_text.format_report_lines(hourly_report, EXACT)


def asset_audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's view count, exact unique users per segment, and segment overlap."""
    return report.audience_totals(
        read_table(spark, data_dir, "page_views"), EXACT, by=["asset_id"]
    )


def profile_audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact daily report with segments from user profiles, the ground truth for the Bloom filters."""
    views = read_table(spark, data_dir, "page_views")
    profiles = read_table(spark, data_dir, "user_profiles")
    daily_report = report.audience_report(views, DAY, EXACT, users=profiles)
    return daily_report.select(
        col("period").cast("date").alias("day"), "records", *EXACT.count_columns
    )


def events_audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact hourly report for shop events, with segments defined by predicates on the customer table."""
    spec = ReportSpec(
        {"a": "c_nationkey % 2 = 0", "b": "c_mktsegment = 'BUILDING'"},
        approx=False,
        exact=True,
    )
    customers = read_table(spark, data_dir, "customer").withColumnRenamed(
        "c_custkey", "user_id"
    )
    return report.audience_report(
        read_table(spark, data_dir, "events"), HOUR, spec, time="ts", users=customers
    )
