"""Format the audience report as labelled lines for console and log output."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    current_timestamp,
    explode,
    format_string,
    lit,
    posexplode,
)

from crowdgauge.functions.periods import to_utc_ntz
from crowdgauge.functions.segments import DEFAULT_SEGMENTS, OVERLAP
from crowdgauge.operators.report import ReportSpec

# Log searches and alerts depend on these exact strings.
LINE_FORMAT = "OUT: %s: %d"
START_MARKER = "---Start New Batch---"
END_MARKER = "---End Batch---"
RECORDS_LABEL = "Total records processed"
BATCH_LABEL = "{mode} distinct {users} this batch"
TOTAL_LABEL = "{mode} distinct {users} overall"
OVERLAP_LABEL = "{mode} intersection {users}"
SEGMENT_LABELS = {"all": "ids", "male": "males", "age_18_34": "18-34s"}
DEFAULT_OVERLAP_DISPLAY_NAME = "18-34 males"


def get_column_labels(spec: ReportSpec) -> dict[str, str]:
    """Map each report column to its label, in output order."""
    is_default = set(spec.overlapping) == set(DEFAULT_SEGMENTS)
    overlap_name = (
        DEFAULT_OVERLAP_DISPLAY_NAME if is_default else " and ".join(spec.overlapping)
    )
    labels = {"records": RECORDS_LABEL}
    for mode in sorted(spec.modes):
        for name in spec.names:
            format_args = {
                "mode": mode.title(),
                "users": SEGMENT_LABELS.get(name, name),
            }
            labels[f"{mode}_{name}_batch"] = BATCH_LABEL.format(**format_args)
            labels[f"{mode}_{name}_total"] = TOTAL_LABEL.format(**format_args)
        if spec.overlapping:
            labels[f"{mode}_{OVERLAP}_total"] = OVERLAP_LABEL.format(
                mode=mode.title(), users=overlap_name
            )
    return labels


def format_report_lines(report: DataFrame, spec: ReportSpec) -> DataFrame:
    """Return one row per period and metric, with `period`, a 1-based `line_no` and the formatted `line`."""
    exploded_df = report.select(
        "period",
        posexplode(array(*_build_line_columns(spec))).alias("position", "line"),
    )
    return exploded_df.select("period", (col("position") + 1).alias("line_no"), "line")


def format_report_log(report: DataFrame, spec: ReportSpec) -> DataFrame:
    """Return ordered log lines, wrapping each period in start and end markers with the current UTC time."""
    marker_suffix = concat(
        lit("period "), "period", lit(", written "), to_utc_ntz(current_timestamp())
    )
    header, footer = (
        concat_ws(" ", lit(marker), marker_suffix)
        for marker in (START_MARKER, END_MARKER)
    )
    return report.orderBy("period").select(
        explode(array(header, *_build_line_columns(spec), footer)).alias("line")
    )


def format_batch_report(report: Mapping[str, Any], spec: ReportSpec) -> str:
    """Format the report of one streaming micro-batch for the console."""
    lines = [
        LINE_FORMAT % (label, report[column])
        for column, label in get_column_labels(spec).items()
    ]
    return "\n".join(
        [
            f"{START_MARKER} {report['started_at']}",
            *lines,
            f"{END_MARKER} {report['finished_at']}",
        ]
    )


def _build_line_columns(spec: ReportSpec) -> list[Column]:
    return [
        format_string(LINE_FORMAT, lit(label), column)
        for column, label in get_column_labels(spec).items()
    ]
