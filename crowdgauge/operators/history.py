"""Maintain segment membership intervals from deliveries, each a full snapshot of the keys it contains."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    when,
    xxhash64,
)

from crowdgauge.functions.segments import Segments, holds, unpivot_segments
from crowdgauge.operators.upsert import split_by_load_date
from crowdgauge.sources.constants import constant_table
from crowdgauge.sources.versioned import VersionedTable

INTERVAL_SCHEMA = "segment string, user_key string, joined_on date, left_on date"

# Partition for open intervals. Closed intervals are partitioned by end date and are not read by later deliveries.
_OPEN = "open"


def aggregate_segment_flags(df: DataFrame, segments: Segments) -> DataFrame:
    """Compute `in_<segment>` flags per `delivered_on` and `user_key`, true if any row matches the segment."""
    flags = [
        bool_or(holds(rule)).alias(f"in_{name}") for name, rule in segments.items()
    ]
    return df.groupBy("delivered_on", "user_key").agg(*flags)


def upsert_deliveries(
    history: VersionedTable, deliveries: DataFrame, segments: Segments
) -> None:
    """Upsert deliveries into a membership interval table in date order, writing one new version per delivery.

    Reloading an unchanged delivery is a no-op. If the latest delivery has changed, for example because of a
    late-arriving file, it is rolled back and reloaded. An older delivery that is new or changed raises `ValueError`,
    since all later deliveries would have to be reprocessed.
    """
    if history.current() is None:
        history.replace(constant_table(history.spark, [], INTERVAL_SCHEMA), lit(_OPEN))
    for day, delivery in split_by_load_date(
        aggregate_segment_flags(deliveries, segments), "delivered_on"
    ):
        digests = history.notes()
        digest = list(
            delivery.agg(count("*"), bit_xor(xxhash64(*delivery.columns))).first()
        )
        if not day or digests.get(day) == digest:
            continue
        if day < max(digests, default=day):
            raise ValueError(
                f"The delivery of {day} is new or has changed, but {history.path} holds later ones"
            )
        affected_partitions = [_OPEN, day]
        intervals = _apply_delivery(
            history.read(affected_partitions),
            delivery,
            date.fromisoformat(day),
            segments,
        )
        partition_col = coalesce(col("left_on").cast("string"), lit(_OPEN))
        history.replace(
            intervals,
            partition_col,
            keep_other_parts=True,
            drop_parts=affected_partitions,
            notes={**digests, day: digest},
        )


def _apply_delivery(
    intervals: DataFrame, delivery: DataFrame, day: date, segments: Segments
) -> DataFrame:
    """Return the intervals open before `day`, closing those the delivery ends and adding those it starts."""
    previously_open = intervals.filter(col("joined_on") < day).drop("left_on")
    updates = delivery.select(
        "user_key", unpivot_segments(segments, is_member="in_{}".format)
    )
    return (
        previously_open.join(updates, ["segment", "user_key"], "full")
        .filter("joined_on IS NOT NULL OR is_member")
        .withColumns(
            {
                "joined_on": coalesce("joined_on", lit(day)),
                "left_on": when(~col("is_member"), day),
            }
        )
        .drop("is_member")
    )
