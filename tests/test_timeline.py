from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from crowdgauge.functions.periods import SECOND
from crowdgauge.operators import timeline
from crowdgauge.operators.report import EXACT_AND_ESTIMATED, audience_report
from crowdgauge.operators.timeline import add_running_totals, forward_fill_periods
from crowdgauge.plans import streams
from crowdgauge.sources.constants import constant_table
from crowdgauge.streaming import series
from tests.warehouse import assert_same_rows, collect_sorted_tuples


def reduce_chunk_size(monkeypatch):
    for module in (timeline, series):
        monkeypatch.setattr(module, "STRETCH_PERIODS", 4)


@pytest.mark.parametrize("in_stretches", [False, True])
def test_running_totals_carry_across_gaps_and_chunks(spark, monkeypatch, in_stretches):
    reduce_chunk_size(monkeypatch)
    rng = Random(1)
    gains = {
        site: {period: rng.randrange(9) for period in rng.sample(range(90), 20)}
        for site in (None, "a")
    }
    rows = [
        (site, period, gain) for site in gains for period, gain in gains[site].items()
    ]
    gains_df = constant_table(spark, rows, "site string, period bigint, gain bigint")

    filled_df = forward_fill_periods(
        add_running_totals(
            gains_df, {"total": (F.sum, "gain")}, ["site"], in_stretches
        ),
        {"gain": 0},
    )
    expected = [
        (
            site,
            period,
            site_gains.get(period, 0),
            sum(gain for p, gain in site_gains.items() if p <= period),
        )
        for site, site_gains in gains.items()
        for period in range(min(site_gains), max(site_gains) + 1)
    ]
    assert sorted(collect_sorted_tuples(filled_df), key=str) == sorted(
        expected, key=str
    )


def test_per_second_report_accumulates_exact_and_approx_counts_across_chunks(
    spark, monkeypatch
):
    reduce_chunk_size(monkeypatch)
    start = datetime(2025, 3, 9)
    users = {0: 1, 1: 2, 5: 1, 22: 3, 23: None, 30: 2}
    rows = [
        (user, "18-34", "M" if user == 3 else "F", start + timedelta(seconds=offset))
        for offset, user in users.items()
    ]
    views_df = constant_table(
        spark,
        rows,
        "user_id bigint, age_band string, gender string, received_at timestamp_ntz",
    )

    report = (
        audience_report(views_df, SECOND, EXACT_AND_ESTIMATED)
        .toArrow()
        .sort_by("period")
    )
    cumulative_users = [
        {user for offset, user in users.items() if offset <= second} - {None}
        for second in range(31)
    ]
    for mode in ("exact", "approx"):
        assert report[f"{mode}_all_total"].to_pylist() == list(
            map(len, cumulative_users)
        )
        assert report[f"{mode}_overlap_total"].to_pylist() == [
            int(3 in user_ids) for user_ids in cumulative_users
        ]
        assert report[f"{mode}_all_batch"].to_pylist() == [
            int(bool(users.get(second))) for second in range(31)
        ]
    assert audience_report(views_df.limit(0), SECOND, EXACT_AND_ESTIMATED).isEmpty()


def test_long_per_second_report_is_distributed_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    timestamp_expr = "TIMESTAMP_NTZ '2025-01-01 00:00:00' + id * INTERVAL '100' SECOND AS received_at"
    views_df = spark.range(3001).selectExpr(
        "id AS user_id", "'65+' AS age_band", "'M' AS gender", timestamp_expr
    )
    partition_ids = (
        audience_report(views_df, SECOND)
        .withColumn("task", spark_partition_id())
        .toArrow()["task"]
    )
    assert len(partition_ids) == 300_001
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < 100_000


def test_chunked_streaming_series_matches_unchunked(
    spark, awkward, monkeypatch, written_plans
):
    expected = streams.stream_carry_forward(spark, awkward.path).toArrow()
    reduce_chunk_size(monkeypatch)
    assert_same_rows(streams.stream_carry_forward(spark, awkward.path), expected)
    assert "_next_stretch" in "".join(written_plans)
