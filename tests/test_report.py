from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from crowdgauge.functions import sketches
from crowdgauge.functions.periods import DAY, HOUR, SECOND, WEEK
from crowdgauge.operators.report import (
    EXACT_AND_ESTIMATED,
    ReportSpec,
    audience_report,
    audience_totals,
)
from crowdgauge.operators.uniques import find_heavy_users
from crowdgauge.plans import reports
from crowdgauge.sources.constants import constant_table
from crowdgauge.sources.versioned import VersionedTable, load
from tests.warehouse import collect_sorted_tuples

VIEWS_SCHEMA = (
    "user_id bigint, age_band string, gender string, received_at timestamp_ntz"
)


def timestamp_at(hour):
    return datetime(2025, 3, 9, hour)


def test_overlap_spans_views_and_empty_hours_carry_totals_forward(spark):
    rows = [
        (42, "65+", "M", timestamp_at(1)),
        (None, "18-34", "M", timestamp_at(1)),
        (42, "18-34", "F", timestamp_at(3)),
    ]
    views = constant_table(spark, rows, VIEWS_SCHEMA)
    counts = {
        timestamp_at(1): (1, 1, 1, 1, 0, 0, 0),
        timestamp_at(2): (0, 1, 0, 1, 0, 0, 0),
        timestamp_at(3): (1, 1, 0, 1, 1, 1, 1),
    }
    expected = [
        (hour, records, *counts[hour], *counts[hour])
        for hour, records in zip(counts, (2, 0, 1))
    ]
    assert (
        collect_sorted_tuples(audience_report(views, HOUR, EXACT_AND_ESTIMATED))
        == expected
    )


@pytest.mark.parametrize("precision", [8, 14])
def test_report_supports_custom_key_grouping_segments_and_precision(spark, precision):
    rows = [
        ("ann", None, 1, timestamp_at(0)),
        ("ann", None, 6, timestamp_at(2)),
        ("bob", None, 3, timestamp_at(2)),
        ("ann", "shop", 7, timestamp_at(5)),
    ]
    events = constant_table(
        spark, rows, "visitor string, place string, score int, seen timestamp_ntz"
    )
    segments = {"odd": "score % 2 = 1", "high": col("score") > 5, "low": "score < 2"}
    spec = ReportSpec(segments, exact=True, precision=precision)

    report = audience_report(
        events, HOUR, spec, key="visitor", time="seen", by=["place"]
    )
    assert collect_sorted_tuples(
        report.select(
            "place", "approx_all_total", "exact_overlap_total", "approx_overlap_total"
        )
    ) == [
        (None, 1, 0, 0),
        (None, 1, 0, 0),
        (None, 2, 1, 1),
        ("shop", 1, 0, 0),
    ]


def test_estimates_are_within_tolerance_for_known_population(spark):
    users = spark.range(1_000_000).selectExpr(
        "id AS user_id",
        "if(id % 2 = 0, 'M', 'F') AS gender",
        "if(id % 5 = 1, '18-34', '65+') AS age_band",
    )
    totals = audience_totals(users, EXACT_AND_ESTIMATED).first()
    for name, size in {"all": 1_000_000, "male": 500_000, "age_18_34": 200_000}.items():
        assert totals[f"exact_{name}_total"] == size
        assert totals[f"approx_{name}_total"] == pytest.approx(size, rel=0.05)
    assert totals.exact_overlap_total == 100_000
    assert totals.approx_overlap_total == pytest.approx(100_000, abs=0.05 * 600_000)


def test_sketch_union_and_intersection_properties(spark):
    ids = col("id")
    sketches_df = spark.range(100_000).agg(
        sketches.sketch(ids, ids < 50_000).alias("low"),
        sketches.sketch(ids, ids >= 50_000).alias("high"),
        lit(None).cast("binary").alias("nobody"),
    )
    merges = [
        ("low", "high"),
        ("high", "low"),
        ("low", "high", "low"),
        ("nobody", "low", "nobody", "high"),
    ]
    assert (
        len(
            set(
                sketches_df.select(
                    *[sketches.estimate(sketches.union(*merge)) for merge in merges]
                ).first()
            )
        )
        == 1
    )

    disjoint_overlap, null_overlap = sketches_df.select(
        sketches.estimate_overlap("low", "high"),
        sketches.estimate_overlap("low", "nobody"),
    ).first()
    assert 0 <= disjoint_overlap < 5_000
    assert null_overlap == 0


def test_finds_heavy_hitters_when_users_far_outnumber_counters(spark):
    user_id_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 999 = 1 THEN -2 WHEN id % 2400 = 2 THEN -3 ELSE id END AS user_id"
    views = spark.range(0, 600_000, 1, 7).selectExpr(user_id_expr)
    views_by_user = {
        row.user_id: row.approx_views
        for row in find_heavy_users(views, mergers=3).collect()
    }
    assert views_by_user.keys() == {-1, -2}
    assert 200_000 <= views_by_user[-1] < 200_300
    assert 601 <= views_by_user[-2] < 901


def test_floors_pre_epoch_timestamps_to_period_start(spark):
    timestamps = constant_table(
        spark, [[datetime(1969, 12, 31, 23, 59, 59, 999_999)]], "time timestamp_ntz"
    )
    assert tuple(
        timestamps.select(
            *[grain.floor("time") for grain in (SECOND, HOUR, DAY, WEEK)]
        ).first()
    ) == (
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1969, 12, 31, 23),
        datetime(1969, 12, 31),
        datetime(1969, 12, 29),
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"segments": {"all": "true"}},
        {"segments": {"a b": "true"}},
        {"overlap": ["male"]},
        {"overlap": ["male", "x"]},
    ],
)
def test_rejects_invalid_report_spec(settings):
    with pytest.raises(ValueError):
        ReportSpec(**settings)


def test_rerun_overwrites_stored_report(spark, awkward, empty, output):
    assert not reports.audience_report(spark, awkward.path, output).isEmpty()
    reports.audience_report(spark, empty.path, output)
    assert load(spark, f"{output}/report").isEmpty()


def test_log_lists_every_hour_in_order_between_timestamped_markers(
    spark, awkward, output
):
    expected = [
        line
        for _, _, line in collect_sorted_tuples(
            reports.write_report(spark, awkward.path, output)
        )
    ]
    (log_dir,) = VersionedTable(spark, f"{output}/log").folders()
    lines = [
        line
        for path in sorted(Path(log_dir).glob("part-*"))
        for line in path.read_text().splitlines()
    ]

    assert [
        line for index, line in enumerate(lines) if index % 10 not in (0, 9)
    ] == expected
    for marker, marker_lines in (
        ("---Start New Batch---", lines[::10]),
        ("---End Batch---", lines[9::10]),
    ):
        assert all(line.startswith(marker) for line in marker_lines)
        assert (
            abs(
                datetime.fromisoformat(marker_lines[0].split("written ")[1])
                - datetime.now()
            ).days
            < 2
        )
