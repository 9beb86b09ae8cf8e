"""Audience report of per-period and cumulative distinct users: overall, per segment and in the segment overlap."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    greatest,
    hll_union_agg,
    isnotnull,
    lit,
    when,
)

from crowdgauge.functions import sketches
from crowdgauge.functions.columns import coalesce_zero
from crowdgauge.functions.periods import HOUR, Grain
from crowdgauge.functions.segments import (
    DEFAULT_SEGMENTS,
    ALL_USERS_SEGMENT,
    OVERLAP,
    Segments,
    holds,
    with_all_users_segment,
)
from crowdgauge.operators.timeline import (
    RunningTotal,
    add_running_totals,
    forward_fill_periods,
)


@dataclass(frozen=True)
class ReportSpec:
    """Configuration of a report's metrics, shared by batch and streaming jobs.

    `overlap` lists the segments to intersect and defaults to all of them. The intersection is over users:
    a user who matches two segments in separate events belongs to both.
    """

    segments: Segments = field(default_factory=lambda: dict(DEFAULT_SEGMENTS))
    overlap: Sequence[str] | None = None
    approx: bool = True
    exact: bool = False
    precision: int = sketches.DEFAULT_PRECISION

    def __post_init__(self) -> None:
        used_names = {ALL_USERS_SEGMENT, OVERLAP}
        for name in self.segments:
            if not re.fullmatch(r"\w+", name, re.ASCII) or name.lower() in used_names:
                raise ValueError(
                    f"Segment name {name!r} is taken or cannot be part of a column name"
                )
            used_names.add(name.lower())
        if self.overlap and (
            len(self.overlap) < 2 or not set(self.overlap) <= set(self.segments)
        ):
            raise ValueError(
                f"The overlap needs two or more of the segments, got {self.overlap}"
            )

    @property
    def names(self) -> list[str]:
        """Segment names, starting with the all-users segment."""
        return [ALL_USERS_SEGMENT, *self.segments]

    @property
    def overlapping(self) -> list[str]:
        if self.overlap is None:
            return list(self.segments) if len(self.segments) > 1 else []
        return list(self.overlap)

    @property
    def totals(self) -> list[str]:
        """Names that have a lifetime total, including any overlap, which has no per-period count."""
        return [*self.names, OVERLAP] if self.overlapping else self.names

    @property
    def modes(self) -> list[str]:
        return [
            mode
            for mode, enabled in (("exact", self.exact), ("approx", self.approx))
            if enabled
        ]

    @property
    def count_columns(self) -> list[str]:
        """Names of the user count columns, such as `exact_male_batch` and `approx_overlap_total`."""
        return [
            f"{mode}_{name}_{scope}"
            for mode in self.modes
            for name in self.totals
            for scope in ("batch", "total")
            if (name, scope) != (OVERLAP, "batch")
        ]

    @property
    def total_columns(self) -> list[str]:
        return [f"{mode}_{name}_total" for mode in self.modes for name in self.totals]

    def flags(self, user_col: str = "user_id") -> list[Column]:
        """Return an `in_<name>` membership flag for each of `names`. All flags are false for a null user."""
        has_user = isnotnull(user_col)
        return [
            (has_user & holds(rule)).alias(f"in_{name}")
            for name, rule in with_all_users_segment(self.segments).items()
        ]

    def sketches(self) -> list[Column]:
        """Return a `sketch_<name>` aggregate of the flagged users for each of `names`."""
        return [
            sketches.sketch("user_id", f"in_{name}", self.precision).alias(
                f"sketch_{name}"
            )
            for name in self.names
        ]


ESTIMATED = ReportSpec()
EXACT = ReportSpec(approx=False, exact=True)
EXACT_AND_ESTIMATED = ReportSpec(exact=True)


def audience_report(
    events: DataFrame,
    grain: Grain,
    spec: ReportSpec = ESTIMATED,
    *,
    key: str = "user_id",
    time: str = "received_at",
    by: Sequence[str] = (),
    users: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group and period, from the group's first period to its last, including empty periods.

    The columns are `by`, `period`, `records` and `spec.count_columns`. Events with a null user count
    as records but not as users. Events with a null timestamp are dropped.

    Segment conditions apply to the events, or to `users` if given, which must have one row per `key`.
    """
    period_events = events.filter(isnotnull(time)).withColumns(
        {"period": grain.number(time), "records": lit(1)}
    )
    if users is not None:
        # Pre-aggregate to limit join skew: even the most active user has only one row per period.
        period_events = (
            period_events.groupBy(*by, key, "period")
            .agg(F.sum("records").alias("records"))
            .join(users, key, "left")
        )
    activity = period_events.select(
        *by, "period", "records", col(key).alias("user_id"), *spec.flags(key)
    )
    report = report_from_activity(
        activity, spec, by, in_stretches=grain.seconds < HOUR.seconds
    )
    return report.withColumn("period", grain.start("period"))


def report_from_activity(
    activity: DataFrame,
    spec: ReportSpec,
    by: Sequence[str] = (),
    in_stretches: bool = False,
) -> DataFrame:
    """Build the report from rows with a `period` index, `records`, `user_id` and the spec's membership flags."""
    aggregations = [F.sum("records").alias("records")]
    running_totals: dict[str, RunningTotal] = {}
    if spec.exact:
        activity = _with_first_periods(activity, spec, by)
        aggregations += [
            count_if(f"in_{name}").alias(f"exact_{name}_batch") for name in spec.names
        ]
        aggregations += [
            expr(f"count_if(first_{name} = period) AS new_{name}")
            for name in spec.totals
        ]
        running_totals |= {
            f"exact_{name}_total": (F.sum, f"new_{name}") for name in spec.totals
        }
    if spec.approx:
        aggregations += spec.sketches()
        running_totals |= {
            f"so_far_{name}": (hll_union_agg, f"sketch_{name}") for name in spec.names
        }

    period_metrics = activity.groupBy(*by, "period").agg(*aggregations)
    report = add_running_totals(period_metrics, running_totals, by, in_stretches)
    if spec.approx:
        report = report.withColumns(build_estimate_columns(spec))
    gap_defaults = {
        name: 0
        for name in ("records", *spec.count_columns)
        if name not in spec.total_columns
    }
    return forward_fill_periods(
        report.select(*by, "period", "records", *spec.count_columns, "holds_until"),
        gap_defaults,
    )


def build_estimate_columns(spec: ReportSpec) -> dict[str, Column]:
    """Build the approximate count columns from the `sketch_<name>` and cumulative `so_far_<name>` sketches."""
    columns = {
        f"approx_{name}_batch": sketches.estimate(f"sketch_{name}")
        for name in spec.names
    }
    columns |= {
        f"approx_{name}_total": sketches.estimate(f"so_far_{name}")
        for name in spec.names
    }
    if spec.overlapping:
        columns["approx_overlap_total"] = sketches.estimate_overlap(
            *[f"so_far_{n}" for n in spec.overlapping]
        )
    return columns


def audience_totals(
    events: DataFrame,
    spec: ReportSpec = ESTIMATED,
    *,
    key: str = "user_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `records` and `spec.total_columns` per group, without a breakdown by period."""
    activity = events.select(
        *by, lit(1).alias("records"), col(key).alias("user_id"), *spec.flags(key)
    )
    aggregations = [coalesce_zero(F.sum("records")).alias("records")]
    if spec.exact:
        activity = _aggregate_per_user(activity, spec, by).withColumn(
            "in_overlap", all_of(col(f"in_{name}") for name in spec.overlapping)
        )
        aggregations += [
            count_if(f"in_{name}").alias(f"exact_{name}_total") for name in spec.totals
        ]
    totals = activity.groupBy(*by).agg(
        *aggregations, *(spec.sketches() if spec.approx else [])
    )
    if spec.approx:
        totals = totals.withColumns(
            {f"so_far_{name}": col(f"sketch_{name}") for name in spec.names}
        )
        totals = totals.withColumns(build_estimate_columns(spec))
    return totals.select(*by, "records", *spec.total_columns)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def all_segments_entry_time(first_seen_cols: Sequence[str]) -> Column:
    """Return the latest of a user's segment entry times, or null if they have not entered every segment."""
    return when(all_of(map(isnotnull, first_seen_cols)), greatest(*first_seen_cols))


def _aggregate_per_user(
    activity: DataFrame, spec: ReportSpec, by: Sequence[str]
) -> DataFrame:
    flags = [bool_or(f"in_{name}").alias(f"in_{name}") for name in spec.names]
    return activity.groupBy(*by, "user_id").agg(
        F.sum("records").alias("records"), *flags
    )


def _with_first_periods(
    activity: DataFrame, spec: ReportSpec, by: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per user and period, adding the user's first period in each segment as `first_<name>`.

    The window processes at most one row per user and period, regardless of the user's event count.
    """
    user_window = Window.partitionBy("user_id", *by)
    first_periods = {
        f"first_{name}": expr(f"min(if(in_{name}, period, NULL))").over(user_window)
        for name in spec.names
    }
    user_periods = _aggregate_per_user(activity, spec, [*by, "period"]).withColumns(
        first_periods
    )
    if spec.overlapping:
        return user_periods.withColumn(
            "first_overlap",
            all_segments_entry_time([f"first_{name}" for name in spec.overlapping]),
        )
    return user_periods
