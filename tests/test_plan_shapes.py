"""Tests for the query plan properties that jobs need in order to scale, independent of their results."""

import math
import re

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from crowdgauge.functions.bloom import FilterShape
from crowdgauge.operators.bloom_build import build_segment_filters
from crowdgauge.operators.bloom_probe import tag
from crowdgauge.operators.co_audience import WORD_BITS, assign_item_slots, slot_bits
from crowdgauge.operators.joins import BROADCAST_SETTING
from crowdgauge.plans import filter_probing, stores, trends, uniques
from crowdgauge.sources.scratch import materialize
from crowdgauge.sources.versioned import overwrite_table
from tests.warehouse import SMALL_SKEW_SETTINGS, assert_plans_scalable, get_query_plan

NO_BROADCASTS = {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_scans(plan, table):
    return len(re.findall(rf"Location: .*/{table}\.parquet", plan))


@pytest.mark.parametrize(
    "job",
    [
        uniques.exact_uniques_by_segment,
        uniques.top_assets_by_uniques,
        uniques.demographic_cube,
        trends.running_exact_uniques,
        trends.running_overlap,
        trends.reach_curve_fit,
    ],
)
def test_page_views_are_scanned_once(spark, awkward, written_plans, job):
    result = job(spark, awkward.path)
    assert (
        count_scans("".join([*written_plans, get_query_plan(result)]), "page_views")
        == 1
    )


@pytest.mark.parametrize(
    ("job", "events"),
    [
        (filter_probing.bloom_tag, "id_messages"),
        (filter_probing.filter_flagged, "id_messages"),
        (filter_probing.bloom_semi_join, "page_views"),
        (filter_probing.bloom_suppress_list, "page_views"),
        (filter_probing.bloom_list_reach, "page_views"),
    ],
)
def test_large_bloom_filters_are_probed_in_one_pass_without_sorting(
    spark, awkward, settings, written_plans, job, events
):
    settings(NO_BROADCASTS)
    result = job(spark, awkward.path)
    plans = "".join([*written_plans, get_query_plan(result)])
    probe_plans = "".join(
        plan for plan in [*written_plans, get_query_plan(result)] if "getbit" in plan
    )

    assert count_scans(plans, events) == 1
    assert re.search(r"ShuffledHashJoin\nLeft keys.*_block", probe_plans)
    assert not re.search(r"_block#\d+L? ASC", probe_plans)


def test_bloom_probe_spreads_hot_key_across_partitions(spark, settings):
    filters = materialize(
        build_segment_filters(
            spark.range(1000), "id", {"listed": "true"}, FilterShape()
        )
    )
    settings(SMALL_SKEW_SETTINGS | NO_BROADCASTS)
    views = spark.range(0, 30_000, 1, 30).selectExpr(
        "if(id % 2 = 0, 0, id) AS user_id", "uuid() AS payload"
    )
    tagged = (
        tag(views, "user_id", filters, ["listed"])
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert max(tagged["task"].value_counts().field("counts").to_pylist()) < 15_000 / 3


def test_merge_does_not_shuffle_stored_members(spark, awkward, written_plans):
    stores.merge_user_sets(spark, awkward.path)
    assert "Bucketed: true" in written_plans[-1]
    assert len(re.findall(r"^\(\d+\) Exchange", written_plans[-1], re.MULTILINE)) == 1


@pytest.mark.parametrize("partitions", [1, 100])
def test_item_slots_are_densely_packed_regardless_of_partitioning(spark, partitions):
    slots = assign_item_slots(spark.range(0, 330, 1, partitions), desc("id"))
    assert slots.select(slot_bits("slot")[0]).distinct().count() == math.ceil(
        330 / WORD_BITS
    )
    assert slots.filter("slot != 329 - id").isEmpty()


def test_detects_cross_join_in_write_plan(spark, output, written_plans):
    stored = overwrite_table(
        spark.range(3).crossJoin(spark.range(3).toDF("other")), output
    )
    with pytest.raises(AssertionError):
        assert_plans_scalable(stored, written_plans)
