"""Data quality checks for segment sources: provider files, user profiles and attributes declared on views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, isnull, when

from crowdgauge.functions import fields
from crowdgauge.functions.columns import evaluate_once, sum_where, sum_columns
from crowdgauge.functions.segments import (
    AGE_BANDS,
    GENDERS,
    Segments,
    holds,
    unpivot_segments,
)
from crowdgauge.sources.constants import constant_table

MATCH_STATUSES = ("matched", "other_spelling", "missing")


def audit_files(validated_lines: DataFrame) -> DataFrame:
    """Count malformed lines, non-canonical keys, unknown codes and keys with conflicting values per `file_name`."""
    is_valid = isnull("reason")
    has_known_codes = col("gender").isin(*GENDERS) & col("age_band").isin(*AGE_BANDS)
    value_counts = validated_lines.groupBy(
        "file_name", "reason", "user_key", "age_band", "gender"
    ).count()
    key_stats = value_counts.groupBy("file_name", "reason", "user_key").agg(
        F.sum("count").alias("lines"),
        sum_where(~has_known_codes, "count").alias("unknown_code_lines"),
        count("*").alias("claims"),
    )
    return key_stats.groupBy("file_name").agg(
        F.sum("lines").alias("total_lines"),
        sum_where(~is_valid, "lines").alias("malformed"),
        sum_where(is_valid & ~fields.is_canonical_integer("user_key"), "lines").alias(
            "odd_key_lines"
        ),
        sum_where(is_valid, "unknown_code_lines").alias("unknown_code_lines"),
        count_if(is_valid).alias("distinct_keys"),
        count_if(is_valid & (col("claims") > 1)).alias("conflicting_keys"),
    )


def compute_match_rate(ids: DataFrame, segment_rows: DataFrame) -> DataFrame:
    """Count the messages' user keys and views by match status against the segment rows.

    A key is `matched` on an exact string match, `other_spelling` if only its numeric id matches, or else `missing`.
    """
    message_keys = ids.selectExpr(
        "user_id", "user_key", "1 AS views", "false AS listed"
    )
    segment_keys = segment_rows.select(
        evaluate_once(user_id=fields.to_user_id("user_key")), "user_key"
    )
    per_key = (
        message_keys.union(segment_keys.dropna().selectExpr("*", "0", "true"))
        .groupBy("user_id", "user_key")
        .agg(F.sum("views").alias("views"), bool_or("listed").alias("listed"))
    )
    per_user = per_key.groupBy("user_id").agg(
        expr("if(bool_or(listed), 'other_spelling', 'missing') AS status_of_rest"),
        expr("count_if(listed AND views > 0) AS matched_keys"),
        expr("sum(if(listed, views, 0)) AS matched_views"),
        expr("count_if(NOT listed) AS other_keys"),
        expr("sum(if(listed, 0, views)) AS other_views"),
    )
    statuses = per_user.selectExpr(
        "stack(2, 'matched', matched_keys, matched_views, status_of_rest, other_keys, other_views)"
    ).toDF("match_status", "user_keys", "views")
    zero_counts = constant_table(
        ids.sparkSession, [(status, 0, 0) for status in MATCH_STATUSES], statuses.schema
    )
    return (
        statuses.union(zero_counts)
        .groupBy("match_status")
        .agg(*sum_columns("user_keys", "views"))
    )


def compare_with_profiles(
    views: DataFrame, profiles: DataFrame, segments: Segments
) -> DataFrame:
    """Cross-tabulate viewers per segment by whether any of their views match and whether their profile matches."""
    declared = (
        views.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *[
                bool_or(holds(rule)).alias(f"declared_{name}")
                for name, rule in segments.items()
            ]
        )
    )
    profiled = profiles.select(
        "user_id",
        *[holds(rule).alias(f"profiled_{name}") for name, rule in segments.items()],
    )
    cases = {
        "in_both": "declared_{0} AND profiled_{0}",
        "declared_only": "declared_{0} AND NOT profiled_{0}",
        "profile_only": "NOT declared_{0} AND profiled_{0}",
        "in_neither": "NOT declared_{0} AND NOT profiled_{0}",
        "no_profile_declared": "declared_{0} AND profiled_{0} IS NULL",
        "no_profile_other": "NOT declared_{0} AND profiled_{0} IS NULL",
    }
    agg_exprs = [
        f"count_if({cond.format(name)}) AS {case}_{name}"
        for name in segments
        for case, cond in cases.items()
    ]
    counts = declared.join(profiled, "user_id", "left").selectExpr(*agg_exprs)
    return counts.select(
        unpivot_segments(segments, **{case: f"{case}_{{}}".format for case in cases})
    )


def get_membership_status(segment_rows: DataFrame, segments: Segments) -> DataFrame:
    """Return every past or present (`segment`, `user_key`) membership with an `is_current` flag.

    A membership is current if any row of the key's latest delivery matches the segment.
    """
    latest_deliveries = segment_rows.groupBy("user_key").agg(
        F.max("delivered_on").alias("latest"),
        *[
            F.max(when(holds(rule), col("delivered_on"))).alias(f"latest_{name}")
            for name, rule in segments.items()
        ],
    )
    status = unpivot_segments(
        segments, is_current=lambda name: col(f"latest_{name}") == col("latest")
    )
    return latest_deliveries.select("user_key", status).filter("is_current IS NOT NULL")
