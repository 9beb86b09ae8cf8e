"""Exact unique users per minute of event time, as reported by the viewers' devices."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from crowdgauge.functions.columns import evaluate_once, sum_columns
from crowdgauge.functions.fields import parse_wire_time
from crowdgauge.functions.periods import MINUTE, to_utc_ntz, from_utc_ntz
from crowdgauge.functions.segments import DEFAULT_SEGMENTS, ALL_USERS_SEGMENT, Segments
from crowdgauge.operators.parsing import check_views
from crowdgauge.operators.report import ReportSpec
from crowdgauge.operators.upsert import KeyedTable
from crowdgauge.sources.scratch import persisted
from crowdgauge.sources.versioned import VersionedTable
from crowdgauge.streaming.runner import EVERY_SECOND, start_stream
from crowdgauge.streaming.sightings import (
    with_reject_columns,
    build_reject_entry,
    get_reject_log,
    get_rejected_messages,
    aggregate_batch_users,
    with_user_history,
)
from crowdgauge.streaming.sinks import is_batch_committed


class ViewingMinutes:
    """Counts views with a valid event time and rejects those with a missing, stale or future timestamp.

    Each view's event time is validated against its own arrival time, so the result is independent of batch
    boundaries and a bad device clock cannot advance the watermark. A minute's user state is retained for as
    long as a valid view can still fall in it, plus `max_disorder` for messages read out of arrival order.
    Views read after that go to `rejected` as overdue. If `max_disorder` is None, state is never evicted
    and messages may be read in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        segments: Segments = DEFAULT_SEGMENTS,
        *,
        max_late: timedelta = timedelta(minutes=10),
        max_early: timedelta = timedelta(minutes=1),
        max_disorder: timedelta | None = timedelta(minutes=10),
    ) -> None:
        self._output = output
        self._spec = ReportSpec(segments)
        self._max_late = max_late
        self._max_early = max_early
        self._max_disorder = max_disorder
        self._rejects = get_reject_log(spark, output)
        count_columns = ["records", *[f"{name}_users" for name in self._spec.names]]
        storage = VersionedTable(spark, f"{output}/minutes")
        self._table = KeyedTable(
            storage,
            ["period"],
            dict.fromkeys(count_columns, F.sum),
            col("period").cast("date"),
        )

    def start(
        self, messages: DataFrame, interval: str | None = EVERY_SECOND
    ) -> StreamingQuery:
        minute = when(isnull("reason"), from_utc_ntz(MINUTE.floor("viewed_at"))).alias(
            "minute"
        )
        overdue_entry = when(
            lit(self._max_disorder is not None), build_reject_entry(lit("overdue"))
        ).alias("if_overdue")
        events = with_reject_columns(self._check_times(check_views(messages))).select(
            minute, "user_id", "records", "rejected", overdue_entry, *self._spec.flags()
        )
        valid_events = events.filter("rejected IS NULL")
        if self._max_disorder is not None:
            watermark_delay = (
                self._max_late
                + self._max_early
                + self._max_disorder
                + timedelta(seconds=MINUTE.seconds)
            )
            valid_events = valid_events.withWatermark(
                "minute", f"{watermark_delay.total_seconds()} seconds"
            )
        events_with_history = with_user_history(
            events, self._spec.names, by=["minute"], tracked=valid_events
        )
        return start_stream(
            events_with_history,
            self._output,
            self._handle_batch,
            self._is_stored,
            interval,
        )

    def read(self) -> DataFrame:
        return self._table.storage.read()

    def rejected(self) -> DataFrame:
        return self._rejects.read()

    def _check_times(self, views: DataFrame) -> DataFrame:
        viewed_at = col("viewed_at")
        received_at = col("received_at")
        reject_reason = (
            when(viewed_at.isNull(), "untimed")
            .when(viewed_at < received_at - lit(self._max_late), "stale")
            .when(viewed_at > received_at + lit(self._max_early), "future")
        )
        parsed_views = views.select(
            "*", evaluate_once(viewed_at=parse_wire_time("ts_raw"))
        )
        return parsed_views.withColumn("reason", coalesce("reason", reject_reason))

    def _is_stored(self, batch_id: int) -> bool:
        return is_batch_committed(self._table.storage, batch_id)

    def _handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(batch):
            self._rejects.append(batch_id, self._set_aside(batch))
            if not self._is_stored(batch_id):
                self._table.upsert(self._additions(batch), {"batch_id": batch_id})

    def _set_aside(self, batch: DataFrame) -> DataFrame:
        """Return invalid messages, plus those whose minute was evicted from state and so has no history rows."""
        if self._max_disorder is None:
            return get_rejected_messages(batch)
        history_counts = batch.groupBy("minute").agg(
            count(f"ever_{ALL_USERS_SEGMENT}").alias("remembered")
        )
        overdue = batch.join(
            history_counts.filter("remembered = 0"), "minute", "left_semi"
        )
        return get_rejected_messages(batch).unionByName(overdue.select("if_overdue.*"))

    def _additions(self, batch: DataFrame) -> DataFrame:
        return (
            aggregate_batch_users(
                batch.filter("rejected IS NULL"), self._spec.names, by=["minute"]
            )
            .filter(isnotnull(f"ever_{ALL_USERS_SEGMENT}"))
            .groupBy(to_utc_ntz("minute").alias("period"))
            .agg(
                *sum_columns("records"),
                *[
                    count_if(f"new_{name}").alias(f"{name}_users")
                    for name in self._spec.names
                ],
            )
        )
