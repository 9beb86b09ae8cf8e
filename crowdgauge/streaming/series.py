"""A gap-filled time series of exact reports, one per arrival period."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    expr,
    floor,
    greatest,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from crowdgauge.functions.columns import sum_columns
from crowdgauge.functions.periods import SECOND, Grain
from crowdgauge.functions.segments import DEFAULT_SEGMENTS, OVERLAP, Segments, holds
from crowdgauge.operators.parsing import filter_valid_rows, check_views
from crowdgauge.operators.report import ReportSpec, all_of
from crowdgauge.operators.timeline import (
    STRETCH_PERIODS,
    add_running_totals,
    period_window,
    forward_fill_periods,
)
from crowdgauge.operators.upsert import KeyedTable
from crowdgauge.sources.scratch import persisted
from crowdgauge.sources.versioned import VersionedTable
from crowdgauge.streaming.runner import EVERY_SECOND, start_stream
from crowdgauge.streaming.sightings import aggregate_batch_users, with_user_history
from crowdgauge.streaming.sinks import BatchLog, Listener, discard, is_batch_committed

_PERIODS_PER_PARTITION = 3600


class ReportSeries:
    """Incrementally maintains the result of `audience_report` over all data streamed so far.

    Empty periods report 0 and carry the totals forward. Messages may be read in any order: each period's users
    are stored in `activity`, and a batch recomputes the series from the earliest period it affects. For in-order
    data that is just the last period, so any extra cost depends on how far back the late data goes.
    `on_batch` receives the reports that a batch inserted or updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        segments: Segments = DEFAULT_SEGMENTS,
        grain: Grain = SECOND,
        on_batch: Listener | None = None,
    ) -> None:
        self._output = output
        self._grain = grain
        self._on_batch = on_batch
        self._spec = ReportSpec(segments, approx=False, exact=True)
        # New messages can only increase a period's counts, so the maximum is the latest value.
        merge_aggs = dict.fromkeys(
            ["records", *self._spec.count_columns, "batch_id"], F.max
        )
        partition_key = floor(col("period") / _PERIODS_PER_PARTITION)
        self._reports = KeyedTable(
            VersionedTable(spark, f"{output}/reports"),
            ["period"],
            merge_aggs,
            partition_key,
        )
        flag_fields = ", ".join(
            f"in_{name} boolean, known_{name} boolean" for name in self._spec.names
        )
        activity_schema = (
            f"period bigint, user_id bigint, records bigint, {flag_fields}"
        )
        self._activity = BatchLog(spark, f"{output}/activity", activity_schema)

    def start(
        self, messages: DataFrame, interval: str | None = EVERY_SECOND
    ) -> StreamingQuery:
        period = self._grain.number("received_at").alias("period")
        events = filter_valid_rows(check_views(messages)).select(
            period,
            "user_id",
            lit(1).cast("bigint").alias("records"),
            *self._spec.flags(),
        )
        events_with_history = with_user_history(events, self._spec.names)
        return start_stream(
            events_with_history,
            self._output,
            self._handle_batch,
            self._is_stored,
            interval,
        )

    def read(self) -> DataFrame:
        return self._as_reports(self._reports.storage.read())

    def _as_reports(self, stored_reports: DataFrame) -> DataFrame:
        return stored_reports.withColumn("period", self._grain.start("period")).drop(
            "batch_id"
        )

    def _is_stored(self, batch_id: int) -> bool:
        return is_batch_committed(self._reports.storage, batch_id)

    def _handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._is_stored(batch_id):
            discard(batch)
            return
        last_stored_period = self._reports.storage.notes().get("last_period")
        prior_totals = dict.fromkeys(self._spec.total_columns, 0)
        with persisted(batch):
            first, last = batch.agg(
                F.min("period"), greatest(F.max("period"), lit(last_stored_period))
            ).first()
            activity = self._sightings_and_history(batch)
            if first is not None and last_stored_period is not None:
                first = min(first, last_stored_period)
                stored_reports = self._stored_reports(first - 1, last_stored_period)
                prior_totals = (
                    stored_reports.filter(col("period") < first).first() or prior_totals
                )
                activity = activity.unionByName(
                    self._activity_behind(stored_reports.filter(col("period") >= first))
                )
            self._activity.append(batch_id, self._per_user_and_period(activity))
        is_long_range = first is not None and last - first >= STRETCH_PERIODS
        reports = self._count(
            self._activity.read_batch(batch_id),
            prior_totals,
            in_stretches=is_long_range,
        )
        metadata = {"batch_id": batch_id, "last_period": last}
        self._reports.upsert(
            reports.withColumn("batch_id", lit(batch_id).cast("bigint")), metadata
        )
        if self._on_batch and first is not None:
            self._on_batch(
                self._as_reports(self._stored_reports(first, last)).orderBy("period")
            )

    def _sightings_and_history(self, batch: DataFrame) -> DataFrame:
        """Return the batch's events, plus one row per user with their segment membership before the batch."""
        names = self._spec.names
        events = batch.filter("period IS NOT NULL").drop(
            *[f"ever_{name}" for name in names]
        )
        history = aggregate_batch_users(batch, names).select(
            "user_id", *[f"known_{name}" for name in names]
        )
        return events.unionByName(history, allowMissingColumns=True)

    def _stored_reports(self, first: int, last: int) -> DataFrame:
        partitions = range(
            first // _PERIODS_PER_PARTITION, last // _PERIODS_PER_PARTITION + 1
        )
        return self._reports.storage.read(map(str, partitions)).filter(
            col("period") >= first
        )

    def _activity_behind(self, reports: DataFrame) -> DataFrame:
        """Read the user activity for each report's period from the batch that last computed it."""
        batch_ids = [
            row.batch_id for row in reports.select("batch_id").distinct().collect()
        ]
        return (
            self._activity.read(batch_ids)
            .join(reports, ["period", "batch_id"], "left_semi")
            .drop("batch_id")
        )

    def _per_user_and_period(self, activity: DataFrame) -> DataFrame:
        """Aggregate by user and period, setting `known_<name>` if the user was in the segment in an earlier period."""
        names = self._spec.names
        user_periods = activity.groupBy("user_id", "period").agg(
            *sum_columns("records"),
            *[bool_or(f"in_{name}").alias(f"in_{name}") for name in names],
            *[bool_and(f"known_{name}").alias(f"known_{name}") for name in names],
        )
        user_window = Window.partitionBy("user_id")
        preceding_window = period_window(["user_id"]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        # A user was known before this range of periods only if all of their non-null `known_<name>` flags are true.
        known_flags = {
            f"known_{name}": bool_and(f"known_{name}").over(user_window)
            | holds(bool_or(f"in_{name}").over(preceding_window))
            for name in names
        }
        return user_periods.withColumns(known_flags).filter("period IS NOT NULL")

    def _count(
        self, activity: DataFrame, prior_totals: Mapping[str, int], in_stretches: bool
    ) -> DataFrame:
        spec = self._spec
        is_new = {name: expr(f"in_{name} AND NOT known_{name}") for name in spec.names}
        if spec.overlapping:
            is_in_overlap = all_of(
                expr(f"in_{name} OR known_{name}") for name in spec.overlapping
            )
            is_new[OVERLAP] = is_in_overlap & ~all_of(
                col(f"known_{name}") for name in spec.overlapping
            )
        period_counts = activity.groupBy("period").agg(
            *sum_columns("records"),
            *[
                count_if(f"in_{name}").alias(f"exact_{name}_batch")
                for name in spec.names
            ],
            *[
                count_if(condition).alias(f"exact_{name}_total")
                for name, condition in is_new.items()
            ],
        )
        running_counts = add_running_totals(
            period_counts,
            {name: (F.sum, name) for name in spec.total_columns},
            in_stretches=in_stretches,
        )
        totals = {name: col(name) + prior_totals[name] for name in spec.total_columns}
        fill_values = {
            name: 0 for name in ("records", *spec.count_columns) if name not in totals
        }
        return forward_fill_periods(running_counts.withColumns(totals), fill_values)
