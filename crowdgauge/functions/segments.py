"""Segments: named conditions on a row. They may overlap, and a null condition means no member."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, expr, inline, lit, struct

from crowdgauge.functions.columns import ColumnOrName, as_column

# Segment name to condition, given as SQL text or as a boolean column.
Segments = Mapping[str, Column | str]

ALL_USERS_SEGMENT = "all"
OVERLAP = "overlap"

# The codes that clean data uses, and the two segments that are reported unless others are given.
AGE_BANDS = ("12-17", "18-34", "35-49", "50-64", "65+")
GENDERS = ("M", "F")
DEFAULT_SEGMENTS: Segments = {"male": "gender = 'M'", "age_18_34": "age_band = '18-34'"}


def with_all_users_segment(segments: Segments) -> Segments:
    """The segments, preceded by the one that holds the whole audience."""
    return {ALL_USERS_SEGMENT: "true", **segments}


def holds(condition: Column | str) -> Column:
    """The condition as a flag that is never null."""
    return coalesce(
        expr(condition) if isinstance(condition, str) else condition, lit(False)
    )


def segment_flags(segments: Segments) -> list[Column]:
    """One boolean column `in_<segment>` per segment."""
    return [
        holds(condition).alias(f"in_{name}") for name, condition in segments.items()
    ]


def unpivot_segments(
    names: Iterable[str], **columns: Callable[[str], ColumnOrName]
) -> Column:
    """Generator that turns per-segment columns into one row per segment.

    Each keyword names an output column and gives its value for a segment's name.
    """
    rows = [
        struct(
            lit(name).alias("segment"),
            *[
                as_column(value(name)).alias(column)
                for column, value in columns.items()
            ],
        )
        for name in names
    ]
    return inline(array(*rows))
