"""Incremental updates to segment Bloom filters from a stream of views with declared segments."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import StreamingQuery

from crowdgauge.functions.bloom import FilterShape
from crowdgauge.functions.segments import DEFAULT_SEGMENTS, Segments, segment_flags
from crowdgauge.operators.bloom_build import build_segment_filters, merge_filters
from crowdgauge.sources.constants import constant_table
from crowdgauge.sources.filter_store import FilterStore
from crowdgauge.streaming.runner import start_stream
from crowdgauge.streaming.sinks import is_batch_committed


class FilterUpdates:
    """Merges each batch's users into the stored Bloom filters and publishes them as a single new version."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        shape: FilterShape,
        segments: Segments = DEFAULT_SEGMENTS,
    ) -> None:
        self._spark = spark
        self._output = output
        self._shape = shape
        self._segments = segments
        self._filters = FilterStore(spark, output)

    def start(
        self, views: DataFrame, interval: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start or resume the query. Any sizeable batch touches most blocks, so longer intervals are cheaper."""
        flagged_views = views.filter("user_id IS NOT NULL").select(
            "user_id", *segment_flags(self._segments)
        )
        return start_stream(
            flagged_views, self._output, self._handle_batch, self._is_stored, interval
        )

    def read(self) -> DataFrame:
        """Return the current filters."""
        return self._filters.load()

    def views_added(self) -> DataFrame:
        """Return the number of `views` added to each segment's filter."""
        view_counts = self._filters.table.notes().get("views", {})
        rows = [(name, view_counts.get(name, 0)) for name in self._segments]
        return constant_table(self._spark, rows, "segment string, views bigint")

    def _is_stored(self, batch_id: int) -> bool:
        return is_batch_committed(self._filters.table, batch_id)

    def _handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._is_stored(batch_id):
            return
        flags = {name: f"in_{name}" for name in self._segments}
        view_counts = Counter(
            batch.agg(*[count_if(flag).alias(name) for name, flag in flags.items()])
            .first()
            .asDict()
        )
        filters = build_segment_filters(batch, "user_id", flags, self._shape).drop(
            "members"
        )
        if current_version := self._filters.table.current():
            filters = merge_filters(
                self._filters.load(version=current_version), filters
            )
            view_counts.update(current_version.notes.get("views", {}))
        self._filters.save(filters, {"batch_id": batch_id, "views": dict(view_counts)})
