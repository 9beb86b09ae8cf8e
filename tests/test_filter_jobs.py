"""Test that Bloom filter jobs differ from the exact results only by false positives, within theoretical bounds."""

import math
from collections import Counter

import pytest

from crowdgauge.plans import (
    filter_building,
    filter_building_sql,
    filter_probing,
    filter_probing_sql,
    streams,
    streams_sql,
)
from crowdgauge.plans.common_sql import SEGMENT_ROWS, VALID_IDS, standard_num_bits_sql
from crowdgauge.plans.uniques_sql import AUDIENCE_SIZE, DEFAULT_SEGMENT_USERS
from tests.warehouse import (
    overcount_bounds,
    allowed_false_positives,
    assert_within_bounds,
    collect_dicts,
)


def count_row_occurrences(rows):
    return Counter(tuple(row.values()) for row in rows)


def get_false_positive_limits(warehouse):
    """Return the maximum false positives allowed per segment when probing the keys of the ID-only messages."""
    num_keys = warehouse.value(f"SELECT count(DISTINCT user_key) FROM {VALID_IDS}")
    filters = warehouse.rows(filter_building_sql.TRUE_PROVIDER_FILTERS)
    return {
        row["segment"]: allowed_false_positives(
            row["members"], num_keys, row["num_bits"]
        )
        for row in filters
    }


def test_build_filters(spark, warehouse):
    hit_bounds = overcount_bounds(
        lambda row: allowed_false_positives(
            row["members"], row["valid_lines"], row["num_bits"]
        )
    )
    expected = warehouse.query(filter_building_sql.TRUE_PROVIDER_FILTERS)
    assert_within_bounds(
        filter_building.build_filters(spark, warehouse.path),
        expected,
        ["segment"],
        {"hits": hit_bounds},
    )


def test_load_filters(spark, warehouse):
    (loaded,) = collect_dicts(filter_building.load_filters(spark, warehouse.path))
    (expected,) = warehouse.rows(
        f"SELECT * FROM ({filter_building_sql.RULE_FILTERS}) WHERE segment = 'male'"
    )
    assert expected.items() <= loaded.items()
    assert loaded["approx_members"] == pytest.approx(
        expected["members"], rel=0.05, abs=3
    )


def test_audit_filters(spark, warehouse):
    error_bounds = overcount_bounds(
        lambda row: allowed_false_positives(
            row["members"], row["probed"] - row["probed_members"], row["num_bits"]
        )
    )
    audit_df = filter_building.audit_filters(spark, warehouse.path)
    expected = warehouse.query(filter_building_sql.TRUE_FILTER_AUDIT)
    assert_within_bounds(
        audit_df,
        expected,
        ["segment"],
        {"hits": error_bounds, "false_positives": error_bounds},
    )
    assert audit_df.filter("hits != probed_members + false_positives").isEmpty()


def test_merge_filters(spark, warehouse):
    num_keys = warehouse.value(f"SELECT count(DISTINCT user_key) FROM {SEGMENT_ROWS}")
    num_bits = warehouse.value(standard_num_bits_sql("segment_lines"))
    hit_bounds = overcount_bounds(
        lambda row: allowed_false_positives(
            row["members"], num_keys - row["members"], num_bits
        )
    )
    expected = warehouse.query(filter_building_sql.TRUE_MERGED_FILTERS)
    merged_df = filter_building.merge_filters(spark, warehouse.path)
    assert_within_bounds(
        merged_df, expected, ["segment", "delivered_on"], {"hits": hit_bounds}
    )


def test_fold_delivery(spark, warehouse):
    num_keys = warehouse.value(f"SELECT count(DISTINCT user_key) FROM {SEGMENT_ROWS}")
    error_bounds = overcount_bounds(
        lambda row: allowed_false_positives(
            row["hits_after"], num_keys, row["num_bits"]
        )
    )
    merged_df = filter_building.fold_delivery(spark, warehouse.path)
    expected = warehouse.query(filter_building_sql.TRUE_MERGED_DELIVERY)
    assert_within_bounds(
        merged_df,
        expected,
        ["segment"],
        {"hits": error_bounds, "already_accepted": error_bounds},
    )
    assert merged_df.filter(
        "hits_after < hits_before + delivered_keys - already_accepted"
    ).isEmpty()


def test_rebuild_stale_filters(spark, warehouse):
    num_bits = warehouse.value(standard_num_bits_sql("segment_lines"))
    hit_bounds = overcount_bounds(
        lambda row: allowed_false_positives(
            row["current_members"], row["stale_members"], num_bits
        )
    )
    expected = warehouse.query(filter_building_sql.TRUE_REBUILT_FILTERS)
    rebuilt_df = filter_building.rebuild_stale_filters(spark, warehouse.path)
    assert_within_bounds(rebuilt_df, expected, ["segment"], {"stale_hits": hit_bounds})


def test_size_list_filters(spark, warehouse):
    def bit_count_bounds(expected_bits, row):
        return expected_bits - 3 * math.sqrt(
            row["num_bits"]
        ), expected_bits + 3 * math.sqrt(row["num_bits"])

    expected = warehouse.query(filter_building_sql.LIST_FILTER_SIZES)
    sizes_df = filter_building.size_list_filters(spark, warehouse.path)
    assert_within_bounds(
        sizes_df, expected, ["list_name"], {"set_bits": bit_count_bounds}
    )


def test_filter_saturation(spark, warehouse):
    (member_counts,) = warehouse.rows(filter_building_sql.PROFILE_MEMBERS)
    filters = {
        row["segment"]: row
        for row in collect_dicts(
            filter_building.filter_saturation(spark, warehouse.path)
        )
    }

    assert filters.keys() == member_counts.keys()
    for segment, row in filters.items():
        assert row["num_bits"] == warehouse.value(
            standard_num_bits_sql("user_profiles")
        )
        assert row["approx_members"] == pytest.approx(
            member_counts[segment], rel=0.01, abs=3
        )
        assert row["false_positive_rate"] == pytest.approx(
            (row["set_bits"] / row["num_bits"]) ** 5, rel=1e-12, abs=0
        )
    set_bit_counts = [filters[segment]["set_bits"] for segment in ("male", "age_18_34")]
    assert max(set_bit_counts) <= filters["either"]["set_bits"] <= sum(set_bit_counts)


def test_bloom_tag(spark, warehouse):
    tagged_df = filter_probing.bloom_tag(spark, warehouse.path)
    expected = warehouse.query(filter_probing_sql.TRUE_TAGS)
    assert_within_bounds(
        tagged_df,
        expected,
        ["topic", "partition_no", "msg_offset"],
        {"in_": overcount_bounds(lambda row: 1)},
    )

    user_tags = collect_dicts(
        tagged_df.select("user_key", "in_male", "in_age_18_34").distinct()
    )
    assert len(user_tags) == len({row["user_key"] for row in user_tags})
    for name, limit in get_false_positive_limits(warehouse).items():
        members = {row["user_key"] for row in expected.to_pylist() if row[f"in_{name}"]}
        assert sum(row[f"in_{name}"] for row in user_tags) - len(members) <= limit


def test_filter_flagged(spark, warehouse):
    actual = count_row_occurrences(
        collect_dicts(filter_probing.filter_flagged(spark, warehouse.path))
    )
    expected = count_row_occurrences(
        warehouse.rows(filter_probing_sql.TRUE_FLAGGED_VIEWS)
    )

    assert not expected - actual
    for name, limit in get_false_positive_limits(warehouse).items():
        assert (
            len({key for segment, *_, key, _ in actual - expected if segment == name})
            <= limit
        )


def test_bloom_semi_join(spark, warehouse):
    actual = count_row_occurrences(
        collect_dicts(filter_probing.bloom_semi_join(spark, warehouse.path))
    )
    expected = count_row_occurrences(
        warehouse.rows(filter_probing_sql.TRUE_MEMBER_VIEWS)
    )
    (member_counts,) = warehouse.rows(filter_building_sql.PROFILE_MEMBERS)
    num_viewers = warehouse.value(AUDIENCE_SIZE)
    num_bits = warehouse.value(standard_num_bits_sql("user_profiles"))

    assert not expected - actual
    false_positive_ids = {row[0] for row in actual - expected}
    assert not false_positive_ids & {None, *[row[0] for row in expected]}
    assert len(false_positive_ids) <= allowed_false_positives(
        member_counts["age_18_34"], num_viewers, num_bits
    )


def test_bloom_suppress_list(spark, warehouse):
    actual = count_row_occurrences(
        collect_dicts(filter_probing.bloom_suppress_list(spark, warehouse.path))
    )
    expected = count_row_occurrences(
        warehouse.rows(filter_probing_sql.TRUE_SHAREABLE_VIEWS)
    )

    assert not actual - expected
    false_positive_ids = {row[0] for row in expected - actual}
    assert not false_positive_ids & {None, *[row[0] for row in actual]}
    assert len(false_positive_ids) <= 0.002 * warehouse.value(AUDIENCE_SIZE) + 10


def test_bloom_list_reach(spark, warehouse):
    reach_bounds = overcount_bounds(
        lambda row: 0.002 * (row["viewers"] - row["approx_reached"]) + 10
    )
    expected = warehouse.query(filter_probing_sql.TRUE_LIST_REACH)
    assert_within_bounds(
        filter_probing.bloom_list_reach(spark, warehouse.path),
        expected,
        ["list_name"],
        {"approx": reach_bounds},
    )


def test_bloom_new_users(spark, warehouse):
    def undercount_bounds(exact, _):
        return 0.96 * exact - 20, exact

    expected = warehouse.query(filter_probing_sql.TRUE_NEW_USERS)
    weekly_df = filter_probing.bloom_new_users(spark, warehouse.path)
    assert_within_bounds(
        weekly_df, expected, ["week_start"], {"approx": undercount_bounds}
    )


def test_stream_bloom_exact_report(spark, warehouse):
    limits = get_false_positive_limits(warehouse)
    bounds = {
        f"exact_{name}": overcount_bounds(lambda row, name=name: limits[name])
        for name in limits
    }
    bounds["exact_overlap"] = overcount_bounds(lambda row: sum(limits.values()))
    expected = warehouse.query(streams_sql.ENRICHED_ID_TOTALS)
    assert_within_bounds(
        streams.stream_bloom_exact_report(spark, warehouse.path), expected, [], bounds
    )


def test_stream_filter_rollover(spark, warehouse):
    num_keys = warehouse.value(f"SELECT count(*) FROM {SEGMENT_ROWS}")
    num_viewers = warehouse.value(AUDIENCE_SIZE)
    error_bounds = overcount_bounds(
        lambda row: allowed_false_positives(num_keys, num_viewers)
    )
    expected = warehouse.query(streams_sql.TRUE_USERS_PER_FILTER_VERSION)
    reports_df = streams.stream_filter_rollover(spark, warehouse.path)
    assert_within_bounds(
        reports_df,
        expected,
        ["delivered_on"],
        dict.fromkeys(["male", "age_18_34", "overlap"], error_bounds),
    )


def test_stream_filter_updates(spark, warehouse):
    member_counts = {
        row["segment"]: row["users"] for row in warehouse.rows(DEFAULT_SEGMENT_USERS)
    }
    hit_bounds = overcount_bounds(
        lambda row: allowed_false_positives(
            member_counts[row["segment"]], row["probed"], row["num_bits"]
        )
    )
    expected = warehouse.query(streams_sql.TRUE_UPDATED_FILTERS)
    assert_within_bounds(
        streams.stream_filter_updates(spark, warehouse.path),
        expected,
        ["segment"],
        {"hits": hit_bounds},
    )
