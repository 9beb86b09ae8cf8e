from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from crowdgauge.operators.joins import (
    BROADCAST_SETTING,
    get_broadcast_limit,
    lookup_join,
    measure_table_bytes,
    salted_join,
)
from crowdgauge.operators.rules import count_segments
from crowdgauge.sources.tables import read_table
from tests.warehouse import SMALL_SKEW_SETTINGS, get_query_plan, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key in two thirds of its rows, and a lookup table covering most keys."""
    skewed_df = spark.range(0, 9000, 1, 30).selectExpr(
        "if(id % 3 > 0, 5, nullif(id, 3)) AS key"
    )
    return skewed_df, spark.range(8000).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_standard_join(skewed, either_join, how):
    skewed_df, lookup_df = skewed
    joined = lookup_join(
        skewed_df, lookup_df, ["key"], measure_table_bytes(lookup_df), how
    )
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )


def test_lookup_table_is_broadcast_only_within_limit(skewed, either_join):
    skewed_df, lookup_df = skewed
    plan = get_query_plan(
        lookup_join(skewed_df, lookup_df, ["key"], measure_table_bytes(lookup_df))
    )
    assert ("ShuffledHashJoin" in plan) == (either_join == "shuffle")
    assert ("BroadcastHashJoin" in plan) == (either_join == "broadcast")
    assert "Sort" not in plan


def test_broadcast_limit_derives_from_heap_size_unless_configured(spark, settings):
    assert get_broadcast_limit(spark) == 6 * 2**30 / 16
    settings({BROADCAST_SETTING: "1000"})
    assert get_broadcast_limit(spark) == 1000


def test_table_size_includes_nested_values(spark):
    def measure_size(num_items):
        return measure_table_bytes(
            spark.range(1).selectExpr(
                f"array_repeat(struct(repeat('x', 100)), {num_items}) AS items"
            )
        )

    assert measure_size(1000) - measure_size(0) > 100_000


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("hot_key", ["key", "nullif(key, 5)"])
def test_shuffled_lookup_join_spreads_hot_key_across_partitions(
    skewed, settings, hot_key, adaptive
):
    skewed_df, lookup_df = skewed
    settings(
        {
            **SMALL_SKEW_SETTINGS,
            BROADCAST_SETTING: "0",
            "spark.sql.adaptive.enabled": adaptive,
        }
    )
    skewed_df = skewed_df.selectExpr(
        f"{hot_key} AS key", "xxhash64(monotonically_increasing_id()) AS payload"
    )
    joined = lookup_join(skewed_df, lookup_df, ["key"]).select(
        "payload", spark_partition_id().alias("task")
    )
    assert max(Counter(row.task for row in joined.collect()).values()) < 9000 / 3


@pytest.mark.parametrize("hot_key", ["key", "nullif(key, 5)"])
def test_salted_join_spreads_duplicate_rows_across_partitions(
    skewed, settings, hot_key
):
    skewed_df, lookup_df = skewed
    settings(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    partition_sizes = (
        salted_join(skewed_df.selectExpr(f"{hot_key} AS key"), lookup_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 9000 / 3


def test_segment_counts_match_for_small_and_large_rule_tables(spark, awkward):
    views = read_table(spark, awkward.path, "page_views")
    rules = read_table(spark, awkward.path, "segment_rules")
    predicate = "segment NOT LIKE '%/X' AND segment NOT LIKE '50%'"
    assert rules.filter(predicate).count() <= 32 < rules.count()
    assert collect_sorted_tuples(
        count_segments(views, rules.filter(predicate))
    ) == collect_sorted_tuples(count_segments(views, rules).filter(predicate))
