"""Audience trends over time: cumulative and trailing reach, churn, retention and growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_or,
    coalesce,
    count,
    count_if,
    explode,
    expr,
    first,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    row_number,
    when,
)

from crowdgauge.functions import sketches
from crowdgauge.functions.columns import coalesce_zero, sum_where, sum_columns
from crowdgauge.functions.periods import DAY, WEEK, Grain
from crowdgauge.functions.segments import Segments, unpivot_segments
from crowdgauge.operators.report import (
    ReportSpec,
    audience_report,
    all_segments_entry_time,
)
from crowdgauge.operators.rules import RuleSet, add_catch_all_rule
from crowdgauge.operators.timeline import fill_gaps, period_window, cumulative_window


def estimate_cumulative_users(
    views: DataFrame, segments: Segments, by: Sequence[str] = ()
) -> DataFrame:
    """Return cumulative views and estimated cumulative users (overall and per segment) for each group and day."""
    spec = ReportSpec(segments, overlap=())
    return audience_report(views, DAY, spec, by=by).select(
        *by,
        F.col("period").cast("date").alias("day"),
        F.sum("records").over(cumulative_window(by)).alias("views_total"),
        *[f"approx_{name}_total" for name in spec.names],
    )


def compute_daily_segment_growth(views: DataFrame, rules: DataFrame) -> DataFrame:
    """Count exact active, new, returning and total users for each rule and day in the views' date range."""
    # Views without a user or a segment count towards no rule, but still extend the date range.
    rule_set = RuleSet(add_catch_all_rule(rules))
    prior_window = period_window(["user_id", "word"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    masks = (
        rule_set.mark(_with_period_number(views, DAY))
        .groupBy("period", "user_id", "word")
        .agg(bit_or("bits").alias("bits"))
        .withColumn(
            "known_bits",
            coalesce_zero(bit_or("bits").over(prior_window)).bitwiseAND(F.col("bits")),
        )
        .groupBy("period", "word", "bits", "known_bits")
        .agg(count("user_id").alias("active_users"))
    )
    new_users = sum_where(expr("getbit(known_bits, bit) = 0"), "active_users").alias(
        "new_users"
    )
    first_day, last_day = (
        agg_fn("period").over(Window.partitionBy()) for agg_fn in (F.min, F.max)
    )
    daily_counts = (
        rule_set.name(masks, keep_unmatched=True)
        .groupBy("segment", "period")
        .agg(*sum_columns("active_users"), new_users)
        .withColumns({"period": coalesce("period", first_day), "last_day": last_day})
        .dropna()
        .groupBy("segment", "period", "last_day")
        .agg(*sum_columns("active_users", "new_users"))
    )
    return fill_gaps(
        daily_counts,
        {"active_users": 0, "new_users": 0},
        ["segment"],
        until=F.col("last_day"),
    ).select(
        "segment",
        DAY.start_date("period").alias("day"),
        "active_users",
        "new_users",
        (F.col("active_users") - F.col("new_users")).alias("returning_users"),
        F.sum("new_users").over(cumulative_window(["segment"])).alias("total_users"),
    )


def compute_cumulative_overlap(
    views: DataFrame, segments: Segments, by: Sequence[str] = ()
) -> DataFrame:
    """Count cumulative users in the segments' intersection (exact and estimated) and union per group and day.

    Both the counts and the sketches need only the day a user first enters each segment. Each user's first and
    last active days are also kept, since they determine the group's date range.
    """
    activity = _with_period_number(views, DAY).select(
        *by, "period", "user_id", *ReportSpec(segments).flags()
    )
    entry_cols = [f"first_{name}" for name in segments]
    per_user = activity.groupBy(*by, "user_id").agg(
        F.min("period").alias("earliest"),
        F.max("period").alias("latest"),
        *[
            expr(f"min(if(in_{name}, period, NULL)) AS first_{name}")
            for name in segments
        ],
    )
    period = F.col("period")
    daily_stats = (
        per_user.withColumn(
            "period", explode(array_distinct(array("earliest", "latest", *entry_cols)))
        )
        .filter(period.isNotNull())
        .groupBy(*by, "period")
        .agg(
            count_if(period == all_segments_entry_time(entry_cols)).alias(
                "new_overlap"
            ),
            count_if(period == least(*entry_cols)).alias("new_union"),
            *[
                sketches.sketch("user_id", period == F.col(col)).alias(f"sketch_{col}")
                for col in entry_cols
            ],
        )
    )
    merged = {
        f"so_far_{col}": hll_union_agg(f"sketch_{col}").over(cumulative_window(by))
        for col in entry_cols
    }
    totals = daily_stats.withColumns(merged).select(
        *by,
        "period",
        F.sum("new_overlap").over(cumulative_window(by)).alias("exact_overlap_total"),
        F.sum("new_union").over(cumulative_window(by)).alias("exact_union_total"),
        sketches.estimate_overlap(*merged).alias("approx_overlap_total"),
    )
    return _convert_period_to_day(fill_gaps(totals, {}, by))


def count_trailing_users(
    views: DataFrame, segments: Segments, lengths: Sequence[int]
) -> DataFrame:
    """Count exact distinct users over the trailing n days (`users_<n>d`) for each day, overall and per segment.

    A visit counts its user in n consecutive daily windows. If the previous visit was g < n days earlier,
    only the last g of those windows gain a user. A daily histogram of gaps is therefore sufficient, which
    avoids exploding each visit into n rows.
    """
    spec = ReportSpec(segments)
    max_length = max(lengths)
    visits = (
        _with_period_number(views, DAY)
        .select("period", "user_id", *spec.flags())
        .groupBy("user_id", "period")
        .agg(*[bool_or(f"in_{name}").alias(f"in_{name}") for name in spec.names])
    )
    prior_window = period_window(["user_id"]).rowsBetween(Window.unboundedPreceding, -1)
    gaps = visits.withColumns(
        {
            f"last_{name}": expr(f"max(if(in_{name}, period, NULL))").over(prior_window)
            for name in spec.names
        }
    ).select(
        "period",
        unpivot_segments(
            spec.names,
            gap=lambda name: expr(
                f"if(in_{name}, least(period - last_{name}, {max_length}), 0)"
            ),
        ),
    )
    histogram = gaps.groupBy("segment", "period", "gap").agg(count("*").alias("users"))

    deltas = (
        histogram.withColumn(
            "last_day", F.max("period").over(Window.partitionBy("segment"))
        )
        .withColumn("length", explode(lit(list(lengths))))
        .selectExpr(
            "segment",
            "length",
            "last_day",
            """stack(3,
                period, 0L,
                period + length - least(gap, length), users,
                period + length, -users
            ) AS (period, change)""",
        )
        .filter("period <= last_day")
        .groupBy("segment", "period")
        .agg(
            *[expr(f"sum(if(length = {n}, change, 0)) AS change_{n}") for n in lengths]
        )
    )
    running_totals = [
        F.sum(f"change_{n}").over(cumulative_window(["segment"])).alias(f"users_{n}d")
        for n in lengths
    ]
    return _convert_period_to_day(
        fill_gaps(deltas.select("segment", "period", *running_totals), {}, ["segment"])
    )


def estimate_trailing_users(
    views: DataFrame, lengths: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return trailing n-day `views_<n>d` and `approx_users_<n>d` per group and day, using daily sketches."""
    columns = []
    for n in lengths:
        window = period_window(by).rowsBetween(1 - n, Window.currentRow)
        columns.append(F.sum("views").over(window).alias(f"views_{n}d"))
        columns.append(
            sketches.estimate(hll_union_agg("sketch").over(window)).alias(
                f"approx_users_{n}d"
            )
        )
    return _convert_period_to_day(
        _build_sketch_series(views, DAY, by).select(*by, "period", *columns)
    )


def estimate_weekly_churn(views: DataFrame) -> DataFrame:
    """Estimate weekly active users and week-over-week retained, gained and lost users, omitting the first week."""
    weekly_sketches = _build_sketch_series(views, WEEK).select(
        "period",
        "sketch",
        lag("sketch").over(period_window()).alias("previous"),
        row_number().over(period_window()).alias("week_no"),
    )
    users = sketches.estimate("sketch")
    retained = sketches.estimate_overlap("sketch", "previous")
    return weekly_sketches.filter("week_no > 1").select(
        WEEK.start_date("period").alias("week_start"),
        users.alias("approx_users"),
        retained.alias("approx_kept"),
        (users - retained).alias("approx_gained"),
        (sketches.estimate("previous") - retained).alias("approx_lost"),
    )


def compute_cohort_retention(views: DataFrame) -> DataFrame:
    """Compute retention for each weekly cohort of first-time users, in the cohort week and every later week."""
    weekly_users = (
        _with_period_number(views, WEEK).select("user_id", "period").distinct()
    )
    cohort = when(
        isnotnull("user_id"), F.min("period").over(Window.partitionBy("user_id"))
    )
    # Views without a user belong to no cohort, but still count when determining the last week.
    counts = (
        weekly_users.withColumn("cohort", cohort)
        .groupBy("cohort", "period")
        .agg(count("*").alias("active_users"))
        .withColumn("last_week", F.max("period").over(Window.partitionBy()))
        .filter("cohort IS NOT NULL")
        .withColumn(
            "cohort_users", first("active_users").over(cumulative_window(["cohort"]))
        )
    )
    return fill_gaps(
        counts, {"active_users": 0}, ["cohort"], until=F.col("last_week")
    ).select(
        WEEK.start_date("cohort").alias("cohort_week"),
        (F.col("period") - F.col("cohort")).cast("int").alias("weeks_later"),
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def compute_reach_curve(views: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return cumulative `total_views` and exact `total_users` for each group and day with views."""
    dated_views = _with_period_number(views.filter("user_id IS NOT NULL"), DAY)
    # Grouping sets compute daily view counts and each user's first day in a single pass.
    daily_counts = (
        dated_views.withColumn("viewed_in", F.col("period"))
        .groupingSets(
            [[*by, "user_id"], [*by, "viewed_in"]], *by, "user_id", "viewed_in"
        )
        .agg(F.min("period").alias("period"), count("*").alias("views"))
        .groupBy(*by, "period")
        .agg(
            sum_where(isnull("user_id"), "views").alias("views"),
            count("user_id").alias("new_users"),
        )
    )
    return daily_counts.select(
        *by,
        DAY.start_date("period").alias("day"),
        F.sum("views").over(cumulative_window(by)).alias("total_views"),
        F.sum("new_users").over(cumulative_window(by)).alias("total_users"),
    )


def fit_reach_curve(
    curve: DataFrame, by: Sequence[str], growth: float = 2, min_points: int = 3
) -> DataFrame:
    """Fit ln(users) = intercept + slope * ln(views), and forecast users at `growth` times the current views."""
    log_users = ln("total_users")
    log_views = ln("total_views")
    fitted = curve.groupBy(*by).agg(
        count("*").alias("points"),
        F.max("total_views").alias("total_views"),
        F.max("total_users").alias("total_users"),
        regr_intercept(log_users, log_views).alias("intercept"),
        regr_slope(log_users, log_views).alias("slope"),
    )
    forecast = F.col("total_users") * F.pow(lit(growth), "slope")
    return fitted.filter(F.col("points") >= min_points).withColumn(
        "forecast_users", forecast
    )


def _with_period_number(views: DataFrame, grain: Grain) -> DataFrame:
    return views.withColumn("period", grain.number("received_at"))


def _convert_period_to_day(series: DataFrame) -> DataFrame:
    return series.withColumn("period", DAY.start_date("period")).withColumnRenamed(
        "period", "day"
    )


def _build_sketch_series(
    views: DataFrame, grain: Grain, by: Sequence[str] = ()
) -> DataFrame:
    """Build a gap-filled time series of `views` and `sketch` per period."""
    per_period = (
        _with_period_number(views, grain)
        .groupBy(*by, "period")
        .agg(count("*").alias("views"), sketches.sketch("user_id").alias("sketch"))
    )
    return fill_gaps(per_period, {"views": 0, "sketch": None}, by)
