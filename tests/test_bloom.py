import hashlib
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, unhex

from crowdgauge.functions.bloom import FilterShape, bitmap_to_words
from crowdgauge.operators import bloom_build, bloom_probe
from crowdgauge.operators.bloom_audit import FalseNegativeError
from crowdgauge.operators.bloom_build import (
    build_segment_filters,
    compare_filters,
    describe_filters,
    merge_filters,
)
from crowdgauge.operators.newcomers import count_new_users
from crowdgauge.plans import filter_building, filter_probing
from crowdgauge.sources.constants import constant_table
from crowdgauge.sources.scratch import materialize
from crowdgauge.sources.versioned import VersionedTable, load
from tests.warehouse import get_query_plan, collect_sorted_tuples, write_tables

# Spans two full blocks and one partial block.
SMALL_SHAPE = FilterShape(70_001)


def make_filter(keys_df, shape=SMALL_SHAPE):
    return materialize(build_segment_filters(keys_df, "id", {"members": "true"}, shape))


def test_filter_shape_sizing():
    assert (
        FilterShape.for_rate(1_000_000, 0.03)
        == FilterShape.standard(1_000_000)
        == FilterShape(7_298_441, 5, 1)
    )
    assert FilterShape.standard(1_000_001).num_bits == 2 * 7_298_441
    assert (
        FilterShape.fitted(0).num_bits
        == FilterShape.for_rate(0, 0.001).num_bits
        == 4096
    )
    with pytest.raises(ValueError):
        FilterShape(0)


@pytest.mark.parametrize("rate", [0.03, 0.001])
def test_no_false_negatives_and_expected_false_positive_rate(spark, either_join, rate):
    filters_df = make_filter(spark.range(100_000), FilterShape.for_rate(100_000, rate))
    accepted_df = bloom_probe.keep_members(
        spark.range(600_000), "id", filters_df, "members"
    )
    true_positives, false_positives = accepted_df.agg(
        count_if(col("id") < 100_000), count_if(col("id") >= 100_000)
    ).first()
    assert true_positives == 100_000
    assert false_positives == pytest.approx(rate * 500_000, rel=0.15)


def test_probe_methods_return_consistent_results(spark, either_join):
    members_df = spark.range(9_000).selectExpr(
        "id", "if(id < 1, 'one', if(id < 400, 'few', 'many')) AS list"
    )
    filters_df = materialize(
        bloom_build.build_sized_filters(members_df, "id", ["list"], 0.05)
    )
    probes_df = spark.range(12_000).selectExpr("nullif(id, 11000) AS id")

    all_matches = collect_sorted_tuples(
        bloom_probe.probe_all_filters(probes_df, "id", filters_df)
    )
    list_probes_df = probes_df.selectExpr(
        "id", "explode(array('one', 'few', 'many', 'unknown')) AS list"
    )
    assert (
        collect_sorted_tuples(
            bloom_probe.probe_matching_filter(list_probes_df, "id", filters_df)
            .filter("accepted")
            .drop("accepted")
        )
        == all_matches
    )
    accepted_rows = collect_sorted_tuples(
        bloom_probe.keep_members(probes_df, "id", filters_df, "few")
    )
    assert accepted_rows == [(key,) for key, name in all_matches if name == "few"]
    assert bloom_probe.drop_members(
        probes_df, "id", filters_df, "few"
    ).count() == 12_000 - len(accepted_rows)
    assert set(collect_sorted_tuples(members_df)) < set(all_matches)


def test_keys_match_as_strings_and_null_never_matches(spark, either_join):
    keys_df = constant_table(spark, [["7"], [""], [None]], "id string")
    filters_df = materialize(
        build_segment_filters(
            keys_df, "id", {"some": "true", "none": "false"}, SMALL_SHAPE
        )
    )
    probes_df = keys_df.union(constant_table(spark, [["007"]], "id string"))

    assert collect_sorted_tuples(
        bloom_probe.tag(probes_df, "id", filters_df, ["some", "none"])
    ) == [
        (None, False, False),
        ("", True, False),
        ("007", False, False),
        ("7", True, False),
    ]
    assert (
        bloom_probe.keep_members(spark.range(7, 8), "id", filters_df, "some").count()
        == 1
    )
    with pytest.raises(LookupError, match="other"):
        bloom_probe.tag(probes_df, "id", filters_df, ["some", "other"])


def test_probing_small_filter_does_not_shuffle_rows(spark):
    input_df = spark.range(0, 5000, 1, 7).withColumn("read_by", spark_partition_id())
    accepted_df = bloom_probe.keep_members(
        input_df, "id", make_filter(spark.range(2000)), "members"
    )
    assert (
        accepted_df.filter(col("read_by") == spark_partition_id()).count()
        == accepted_df.count()
        >= 2000
    )


def test_loading_single_list_uses_predicate_pushdown(spark, awkward, output):
    filter_building.size_list_filters(spark, awkward.path, output)
    for name in ("opt_out", "opt_out ", "", "ü/ber"):
        list_filter_df = load(spark, f"{output}/filters").filter(
            col("list_name") == name
        )
        member_count = awkward.value(
            f"SELECT count(DISTINCT user_id) FROM audience_lists WHERE list_name = '{name}'"
        )
        assert f"EqualTo(list_name,{name})" in get_query_plan(list_filter_df)
        assert describe_filters(list_filter_df).first().members == member_count


def test_saturated_filter_rejects_null(spark):
    saturated_df = make_filter(spark.range(1000), FilterShape(8))
    probes_df = constant_table(spark, [(None, "members")], "id bigint, segment string")
    assert bloom_probe.keep_members(probes_df, "id", saturated_df, "members").isEmpty()
    assert (
        bloom_probe.probe_matching_filter(probes_df, "id", saturated_df)
        .filter("accepted")
        .isEmpty()
    )
    assert bloom_probe.probe_all_filters(
        probes_df.select("id"), "id", saturated_df
    ).isEmpty()
    assert collect_sorted_tuples(
        describe_filters(saturated_df).select("set_bits", "approx_members")
    ) == [(8, None)]


def test_bitmap_to_words_preserves_sign_bit(spark):
    bitmap = unhex(lit("8000000000000000" + "FFFFFFFFFFFFFFFF" + "0000000000000001"))
    assert spark.range(1).select(bitmap_to_words(bitmap)).first()[0] == [
        -(2**63),
        -1,
        1,
    ]


def test_merge_matches_full_build_and_is_commutative_and_idempotent(spark):
    low_df, high_df, full_df = (
        make_filter(spark.range(*bounds))
        for bounds in [(0, 3000), (2000, 5000), (0, 5000)]
    )
    for merged_df in (
        merge_filters(low_df, high_df),
        merge_filters(high_df, low_df, high_df),
    ):
        assert collect_sorted_tuples(compare_filters(merged_df, full_df)) == [
            ("members", 0)
        ]
    missing_bits = (
        describe_filters(full_df).first().set_bits
        - describe_filters(low_df).first().set_bits
    )
    assert collect_sorted_tuples(compare_filters(low_df, full_df)) == [
        ("members", missing_bits)
    ]


@pytest.mark.parametrize(
    "other", [FilterShape(70_002), FilterShape(70_001, 4), FilterShape(70_001, 5, 2)]
)
def test_merge_rejects_mismatched_shapes(spark, other):
    first_df = make_filter(spark.range(10))
    second_df = make_filter(spark.range(0), other)
    with pytest.raises(PySparkException, match="different shapes"):
        merge_filters(first_df, second_df).count()

    days = [date(2025, 1, 1), date(2025, 1, 2)]
    daily_filters_df = first_df.withColumn("day", lit(days[0])).union(
        second_df.withColumn("day", lit(days[1]))
    )
    with pytest.raises(PySparkException, match="different shapes"):
        bloom_build.accumulate_filters(daily_filters_df, "day", days).count()


def test_portable_words_can_be_probed_without_spark(spark, awkward):
    rows = (
        filter_building.export_portable_filters(spark, awkward.path)
        .filter("segment = 'male'")
        .collect()
    )
    words = {row.word_idx: row.word for row in rows}

    def might_contain(user_id):
        digests = [
            hashlib.md5(f"1:{i}:{user_id}".encode()).hexdigest() for i in range(5)
        ]
        positions = [int(digest[:15], 16) % rows[0].num_bits for digest in digests]
        return all(
            words.get(position // 64, 0) >> position % 64 & 1 for position in positions
        )

    for profile in awkward.rows("SELECT * FROM user_profiles"):
        assert might_contain(profile["user_id"]) == (profile["gender"] == "M")


@pytest.fixture
def forgetful_builder(monkeypatch):
    """Return a function that patches the filter builder to drop about half of the members in later builds."""
    original_build = bloom_build.build_filters

    def build_incomplete_filters(members, key, *args, **kwargs):
        return original_build(members.filter(F.hash(key) > 0), key, *args, **kwargs)

    return lambda: monkeypatch.setattr(
        bloom_build, "build_filters", build_incomplete_filters
    )


def test_audit_fails_on_false_negatives(spark, awkward, forgetful_builder):
    forgetful_builder()
    with pytest.raises(FalseNegativeError):
        filter_building.audit_filters(spark, awkward.path)


def test_rebuild_preserves_previous_version_and_publishes_only_if_valid(
    spark, awkward, output, forgetful_builder
):
    filters_table = VersionedTable(spark, f"{output}/filters")
    filter_building.build_filters(spark, awkward.path, output)
    original_df = filters_table.read()
    original_rows = collect_sorted_tuples(original_df)

    filter_building.rebuild_stale_filters(spark, awkward.path, output)
    assert (
        collect_sorted_tuples(original_df)
        == original_rows
        != collect_sorted_tuples(filters_table.read())
    )

    valid_version = filters_table.current()
    forgetful_builder()
    with pytest.raises(FalseNegativeError):
        filter_building.rebuild_stale_filters(spark, awkward.path, output)
    assert filters_table.current() == valid_version


def test_seen_users_filter_is_updated_incrementally_by_week(spark, tmp_path, output):
    def run_job(day, user_ids):
        views = [
            (1, user_id, None, None, None, datetime(2025, 1, day))
            for user_id in user_ids
        ]
        tables = write_tables(tmp_path / str(day), page_views=views)
        return collect_sorted_tuples(
            filter_probing.bloom_new_users(spark, tables.path, output)
        )

    assert run_job(1, []) == []
    assert run_job(6, range(20)) == [(date(2025, 1, 6), 20, 20)]
    assert (
        run_job(22, range(10, 35))
        == run_job(23, range(10, 35))
        == [(date(2025, 1, 20), 25, 15)]
    )
    filters_table = VersionedTable(spark, f"{output}/filters")
    first_week_dirs = filters_table.folders(["2025-01-06"])
    assert run_job(27, range(40)) == [(date(2025, 1, 27), 40, 5)]
    assert filters_table.folders(["2025-01-06"]) == first_week_dirs

    assert run_job(13, [0, 30, 99]) == [(date(2025, 1, 13), 3, 2)]
    assert run_job(28, [99]) == [(date(2025, 1, 27), 1, 0)]


def test_seen_users_filter_adds_layer_at_capacity_to_bound_false_positive_rate(
    spark, output
):
    def estimate_new_users(day, num_users):
        views_df = spark.range(num_users).selectExpr(
            "id AS user_id", f"date'2025-01-{day}' AS week"
        )
        return (
            count_new_users(views_df, "week", VersionedTable(spark, output))
            .first()
            .approx_new_users
        )

    assert estimate_new_users(6, 1000) == 1000
    assert 0.97 * 19_000 <= estimate_new_users(13, 20_000) <= 19_000
    assert 0.97 * 180_000 <= estimate_new_users(20, 200_000) <= 180_000
    assert estimate_new_users(27, 200_000) == 0
    layers = describe_filters(load(spark, output, ["2025-01-27"])).collect()
    assert (
        len(layers) == 3 and sum(layer.false_positive_rate for layer in layers) <= 0.03
    )
