"""Feeds that emit each user once, in the batch where the user first meets a condition.

User state never expires. If a later batch contains an earlier view for a user already in `feed`, the user is not
emitted again: the updated timestamps are written to `corrections` and applied by `read`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from crowdgauge.functions.segments import (
    DEFAULT_SEGMENTS,
    ALL_USERS_SEGMENT,
    Segments,
    segment_flags,
)
from crowdgauge.operators.parsing import filter_valid_rows, check_views
from crowdgauge.operators.report import all_of, all_segments_entry_time
from crowdgauge.sources.scratch import persisted
from crowdgauge.streaming.runner import EVERY_SECOND, start_stream
from crowdgauge.streaming.sightings import aggregate_batch_users, with_user_history
from crowdgauge.streaming.sinks import BatchLog


class _Feed(ABC):
    def __init__(self, spark: SparkSession, output: str, schema: str) -> None:
        self._output = output
        self._feed = BatchLog(spark, f"{output}/feed", schema)
        self._corrections = BatchLog(spark, f"{output}/corrections", schema)

    def emitted(self) -> DataFrame:
        """Return the feed as originally written, without corrections."""
        return self._feed.read()

    def read(self) -> DataFrame:
        """Return the latest row per user after corrections, with the `batch_id` that wrote it."""
        corrections = self._corrections.read()
        latest = (
            corrections.groupBy("user_id")
            .agg(max_by(struct("*"), "batch_id").alias("row"))
            .select("row.*")
        )
        return (
            self.emitted().join(corrections, "user_id", "left_anti").unionByName(latest)
        )

    @abstractmethod
    def _entries(self, batch: DataFrame) -> DataFrame:
        """Return the feed entries determined by a view in this batch, each with an `is_new` flag."""

    def _start(self, df: DataFrame, interval: str | None) -> StreamingQuery:
        return start_stream(
            df, self._output, self._handle_batch, self._feed.holds, interval
        )

    def _handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(self._entries(batch)) as entries:
            self._feed.append(batch_id, entries.filter("is_new").drop("is_new"))
            if not (
                corrections := entries.filter("NOT is_new").drop("is_new")
            ).isEmpty():
                self._corrections.append(batch_id, corrections)


class FirstSeenFeed(_Feed):
    """Emits each user when first seen, with the first asset they viewed."""

    # Break timestamp ties by the smallest asset ID, nulls last.
    _FIRST_VIEW = "min(struct(received_at, asset_id IS NULL AS no_asset, asset_id)) FILTER (WHERE records > 0)"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(
            spark,
            output,
            "user_id bigint, first_seen timestamp_ntz, first_asset_id bigint",
        )

    def start(
        self, views: DataFrame, interval: str | None = EVERY_SECOND
    ) -> StreamingQuery:
        events = views.filter("user_id IS NOT NULL").selectExpr(
            "user_id",
            "received_at",
            "try_cast(asset_id AS bigint)",
            "1L AS records",
            f"true AS in_{ALL_USERS_SEGMENT}",
        )
        first_view_agg = F.expr(f"{self._FIRST_VIEW} AS first_ever")
        return self._start(
            with_user_history(events, [ALL_USERS_SEGMENT], remembered=[first_view_agg]),
            interval,
        )

    def _entries(self, batch: DataFrame) -> DataFrame:
        first_view_aggs = [
            F.expr(f"{self._FIRST_VIEW} AS first_view"),
            F.max("first_ever").alias("first_ever"),
        ]
        return (
            aggregate_batch_users(batch, [ALL_USERS_SEGMENT], also=first_view_aggs)
            .filter("first_view = first_ever")
            .selectExpr(
                "user_id",
                "first_view.received_at AS first_seen",
                "first_view.asset_id AS first_asset_id",
                f"new_{ALL_USERS_SEGMENT} AS is_new",
            )
        )


class OverlapFeed(_Feed):
    """Emits each user as soon as they have been seen in every segment."""

    def __init__(
        self, spark: SparkSession, output: str, segments: Segments = DEFAULT_SEGMENTS
    ) -> None:
        self._segments = segments
        self._firsts = {
            f"first_{name}_at": f"min(if(in_{name}, received_at, NULL))"
            for name in segments
        }
        timestamp_fields = ", ".join(
            f"{name} timestamp_ntz" for name in (*self._firsts, "entered_at")
        )
        super().__init__(spark, output, f"user_id bigint, {timestamp_fields}")

    def start(
        self, messages: DataFrame, interval: str | None = EVERY_SECOND
    ) -> StreamingQuery:
        events = (
            filter_valid_rows(check_views(messages))
            .select(
                "user_id",
                "received_at",
                lit(1).alias("records"),
                *segment_flags(self._segments),
            )
            .filter(" OR ".join(f"in_{name}" for name in self._segments))
        )
        first_seen_aggs = [
            F.expr(f"{expr} AS {name}") for name, expr in self._firsts.items()
        ]
        return self._start(
            with_user_history(events, list(self._segments), remembered=first_seen_aggs),
            interval,
        )

    def _entries(self, batch: DataFrame) -> DataFrame:
        first_seen_columns = list(self._firsts)
        has_first_view = " OR ".join(
            f"{expr} = max({name})" for name, expr in self._firsts.items()
        )
        extra_aggs = [
            *[F.max(name).alias(name) for name in first_seen_columns],
            F.expr(has_first_view).alias("holds_a_first"),
        ]
        was_in_overlap = all_of(col(f"known_{name}") for name in self._segments)
        return (
            aggregate_batch_users(batch, list(self._segments), also=extra_aggs)
            .filter("holds_a_first")
            .select(
                "user_id",
                *first_seen_columns,
                all_segments_entry_time(first_seen_columns).alias("entered_at"),
                (~was_in_overlap).alias("is_new"),
            )
            .dropna()
        )
