"""Tables of approximate unique users, maintained by streaming upserts with one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    hll_union_agg,
    max_by,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from crowdgauge.functions import sketches
from crowdgauge.functions.periods import MINUTE, SECOND, Grain
from crowdgauge.functions.segments import DEFAULT_SEGMENTS, Segments
from crowdgauge.operators.parsing import filter_valid_rows, check_view_ids, check_views
from crowdgauge.operators.report import ReportSpec, audience_totals
from crowdgauge.operators.upsert import KeyedTable
from crowdgauge.sources.versioned import VersionedTable
from crowdgauge.streaming.runner import EVERY_SECOND
from crowdgauge.streaming.sinks import start_upserts

# Period tables are partitioned into ranges of this size, so a batch rewrites only the most recent rows.
PERIODS_PER_PARTITION = 600


class AssetUniques:
    """Estimates each asset's lifetime unique users, per segment and in the overlap.

    Spark's state store holds one sketch per asset and segment, regardless of traffic volume.
    """

    def __init__(
        self, spark: SparkSession, output: str, segments: Segments = DEFAULT_SEGMENTS
    ) -> None:
        self._output = output
        self._spec = ReportSpec(segments)
        # An asset's record count only increases, so the row with the highest count is the latest.
        merge_aggs = dict.fromkeys(
            ["records", *self._spec.total_columns], lambda name: max_by(name, "records")
        )
        self._table = KeyedTable(
            VersionedTable(spark, f"{output}/assets"), ["asset_id"], merge_aggs
        )

    def start(
        self, messages: DataFrame, interval: str | None = EVERY_SECOND
    ) -> StreamingQuery:
        totals = audience_totals(
            filter_valid_rows(check_views(messages)), self._spec, by=["asset_id"]
        )
        return start_upserts(
            totals, self._table, lambda batch: batch, self._output, interval
        )

    def read(self) -> DataFrame:
        return self._table.storage.read()


class PeriodUniques:
    """Estimates the unique users within each arrival period, overall and per segment.

    Sketches are merged on upsert, so periods can be updated at any time and in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        segments: Segments = DEFAULT_SEGMENTS,
        grain: Grain = SECOND,
    ) -> None:
        self._output = output
        self._spec = ReportSpec(segments)
        self._grain = grain
        merge_aggs = {
            "records": F.sum,
            **{f"sketch_{name}": hll_union_agg for name in self._spec.names},
        }
        partition_key = floor(col("period") / PERIODS_PER_PARTITION)
        self._table = KeyedTable(
            VersionedTable(spark, f"{output}/periods"),
            ["period"],
            merge_aggs,
            partition_key,
        )

    def start(
        self, messages: DataFrame, interval: str | None = EVERY_SECOND
    ) -> StreamingQuery:
        period = self._grain.number("received_at").alias("period")
        views = filter_valid_rows(check_views(messages)).select(
            period, "user_id", *self._spec.flags()
        )
        return start_upserts(
            views, self._table, self._sketch_periods, self._output, interval
        )

    def read(self) -> DataFrame:
        return self._table.storage.read().select(
            self._grain.start("period").alias("period"),
            "records",
            *[
                sketches.estimate(f"sketch_{name}").alias(f"approx_{name}_batch")
                for name in self._spec.names
            ],
        )

    def _sketch_periods(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("period").agg(
            count("*").alias("records"), *self._spec.sketches()
        )


class SlidingUniques:
    """Estimates unique users over windows that are `steps` periods long and slide by one period."""

    def __init__(
        self, spark: SparkSession, output: str, grain: Grain = MINUTE, steps: int = 5
    ) -> None:
        self._output = output
        self._grain = grain
        self._steps = steps
        merge_aggs = {"records": F.sum, "sketch": hll_union_agg}
        partition_key = floor(col("period") / PERIODS_PER_PARTITION)
        self._table = KeyedTable(
            VersionedTable(spark, f"{output}/windows"),
            ["period"],
            merge_aggs,
            partition_key,
        )

    def start(
        self, messages: DataFrame, interval: str | None = EVERY_SECOND
    ) -> StreamingQuery:
        views = filter_valid_rows(check_view_ids(messages)).select(
            self._grain.number("received_at").alias("period"), "user_id"
        )
        return start_upserts(
            views, self._table, self._sketch_windows, self._output, interval
        )

    def read(self) -> DataFrame:
        return self._table.storage.read().select(
            self._grain.start("period").alias("window_start"),
            self._grain.start(col("period") + self._steps).alias("window_end"),
            "records",
            sketches.estimate("sketch").alias("approx_users"),
        )

    def _sketch_windows(self, batch: DataFrame) -> DataFrame:
        """Build one sketch per period and merge it into each of its windows, to avoid exploding raw messages."""
        period_sketches = batch.groupBy("period").agg(
            count("*").alias("records"), sketches.sketch("user_id").alias("sketch")
        )
        window_starts = sequence(col("period") - (self._steps - 1), "period")
        return (
            period_sketches.withColumn("period", explode(window_starts))
            .groupBy("period")
            .agg(
                F.sum("records").alias("records"),
                hll_union_agg("sketch").alias("sketch"),
            )
        )
