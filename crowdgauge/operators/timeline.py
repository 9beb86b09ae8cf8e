"""Running totals and gap filling for time series with one row per group and integer `period`.

The series are aggregated, so their length is bounded by the time range, not the event count. A group's hourly
or daily series fits in one task. Per-second and per-minute series are split into chunks processed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lead,
    least,
    lit,
    sequence,
    when,
)

from crowdgauge.sources.scratch import materialize

STRETCH_PERIODS = 2**14

# (aggregate function, input column). The function must be able to re-aggregate its own results, as sum can.
RunningTotal = tuple[Callable[[str], Column], str]


def period_window(by: Sequence[str] = ()) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("period")


def cumulative_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window over a group's periods up to and including the current one."""
    return period_window(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def add_running_totals(
    series: DataFrame,
    totals: Mapping[str, RunningTotal],
    by: Sequence[str] = (),
    in_stretches: bool = False,
) -> DataFrame:
    """Add running `totals` and `holds_until`: the period before the group's next row, or the last row's own period.

    `in_stretches` gives the same result, but limits each window partition to a chunk of `STRETCH_PERIODS` periods.
    Each chunk is seeded with an extra row of the preceding chunks' totals, computed from one row per chunk.
    """
    period = col("period")
    next_chunk_start = lit(None)
    partition_cols = list(by)
    if in_stretches:
        partition_cols.append("_stretch")
        series = materialize(
            series.withColumn("_stretch", floor(period / STRETCH_PERIODS))
        )
        series = series.unionByName(
            _compute_chunk_boundaries(series, totals, by), allowMissingColumns=True
        )
        next_chunk_start = F.max("_next_stretch").over(
            cumulative_window(partition_cols)
        )
    next_period = coalesce(
        lead(period).over(period_window(partition_cols)), next_chunk_start, period + 1
    )
    columns = {
        name: agg_fn(column).over(cumulative_window(partition_cols))
        for name, (agg_fn, column) in totals.items()
    }
    series = series.withColumns({**columns, "holds_until": next_period - 1})
    return series.filter(period.isNotNull()).drop("_stretch", "_next_stretch")


def _compute_chunk_boundaries(
    series: DataFrame, totals: Mapping[str, RunningTotal], by: Sequence[str]
) -> DataFrame:
    """Return one seed row per chunk, with the preceding chunks' totals and the next chunk's first period.

    Seed rows have no `period`, so they sort first within their chunk.
    """
    agg_fns = {column: agg_fn for agg_fn, column in totals.values()}
    chunks = series.groupBy(*by, "_stretch").agg(
        F.min("period").alias("period"),
        *[agg_fn(column).alias(column) for column, agg_fn in agg_fns.items()],
    )
    prior_window = period_window(by).rowsBetween(Window.unboundedPreceding, -1)
    return chunks.select(
        *by,
        "_stretch",
        lead("period").over(period_window(by)).alias("_next_stretch"),
        *[
            agg_fn(column).over(prior_window).alias(column)
            for column, agg_fn in agg_fns.items()
        ],
    )


def fill_gaps(
    series: DataFrame,
    fill_values: Mapping[str, int | None],
    by: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Add rows for missing periods from each group's first period to its last, or to `until` if given.

    Added rows use `fill_values` for the listed columns and forward-fill all others.
    """
    period = col("period")
    end_period = coalesce(
        lead(period).over(period_window(by)) - 1, period if until is None else until
    )
    return forward_fill_periods(
        series.withColumn("holds_until", end_period), fill_values
    )


def forward_fill_periods(
    series: DataFrame, fill_values: Mapping[str, int | None]
) -> DataFrame:
    """Fill gaps like `fill_gaps`, using an existing `holds_until` column. Long gaps are chunked to bound array size."""
    chunk_starts = sequence(
        "period", "holds_until", lit(STRETCH_PERIODS).cast("bigint")
    )
    periods = sequence(
        "_start", least(col("_start") + STRETCH_PERIODS - 1, "holds_until")
    )
    exploded = series.withColumn("_start", explode(chunk_starts)).withColumn(
        "_filled", explode(periods)
    )
    is_original = col("_filled") == col("period")
    values = {
        name: when(is_original, col(name)).otherwise(value)
        for name, value in fill_values.items()
    }
    return exploded.withColumns({**values, "period": col("_filled")}).drop(
        "holds_until", "_start", "_filled"
    )
