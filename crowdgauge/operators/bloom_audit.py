"""Audit stored Bloom filters against exact segment membership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from crowdgauge.functions.columns import coalesce_zero, sum_where
from crowdgauge.operators.bloom_build import describe_filters
from crowdgauge.operators.bloom_probe import probe_all_filters
from crowdgauge.operators.report import all_of
from crowdgauge.operators.rules import match_rules, get_rule_attributes
from crowdgauge.sources.scratch import materialize


class FalseNegativeError(RuntimeError):
    """Raised when a filter rejects one of its members, meaning it is corrupt or was built from different data."""


def audit_rule_filters(
    filters: DataFrame, rules: DataFrame, profiles: DataFrame, users: DataFrame
) -> DataFrame:
    """Probe each rule's filter with distinct `users`, counting false positives and negatives against `profiles`."""
    attributes = get_rule_attributes(rules)
    user_attrs = profiles.select("user_id", *attributes, lit(True).alias("has_profile"))
    probed_users = materialize(
        users.select("user_id")
        .dropna()
        .distinct()
        .join(user_attrs, "user_id", "left")
        .fillna(False, "has_profile")
    )

    # Users with identical profiles belong to the same segments, so evaluate the rules once per distinct profile.
    profile_counts = probed_users.groupBy("has_profile", *attributes).count()
    matched_profiles = match_rules(profile_counts.filter("has_profile"), rules)
    member_counts = matched_profiles.groupBy("segment").agg(
        F.sum("count").alias("probed_members")
    )
    accepted = (
        probe_all_filters(probed_users, "user_id", filters)
        .groupBy("segment", "has_profile", *attributes)
        .count()
    )
    is_member = col("has_profile") & all_of(
        isnull(f"rule.{name}") | col(name).eqNullSafe(col(f"rule.{name}"))
        for name in attributes
    )
    hit_counts = (
        accepted.join(
            rules.select("segment", struct(*attributes).alias("rule")), "segment"
        )
        .groupBy("segment")
        .agg(
            F.sum("count").alias("hits"),
            sum_where(is_member, "count").alias("true_hits"),
        )
    )
    return (
        describe_filters(filters)
        .select("segment", "num_bits", "members")
        .join(member_counts, "segment", "left")
        .join(hit_counts, "segment", "left")
        .fillna(0)
        .select(
            "segment",
            "num_bits",
            "members",
            coalesce_zero(probed_users.groupBy().count().scalar()).alias("probed"),
            "probed_members",
            "hits",
            (col("hits") - col("true_hits")).alias("false_positives"),
            (col("probed_members") - col("true_hits")).alias("false_negatives"),
        )
    )


def assert_no_false_negatives(audit: DataFrame) -> DataFrame:
    """Return a stored audit unchanged, or raise `FalseNegativeError` if it has any `false_negatives`."""
    if failed_row := audit.filter("false_negatives > 0").first():
        raise FalseNegativeError(f"A filter rejects its own members: {failed_row}")
    return audit
