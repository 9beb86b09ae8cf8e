"""Test the main streaming job across micro-batches. The malformed payloads are synthetic."""

import shutil
from datetime import datetime
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from crowdgauge.functions.bloom import FilterShape
from crowdgauge.functions.segments import AGE_BANDS, DEFAULT_SEGMENTS
from crowdgauge.operators.bloom_build import build_segment_filters
from crowdgauge.operators.parsing import check_view_ids, check_views
from crowdgauge.operators.report import (
    ESTIMATED,
    EXACT,
    EXACT_AND_ESTIMATED,
    ReportSpec,
)
from crowdgauge.plans import streams, streams_sql
from crowdgauge.sources.constants import constant_table
from crowdgauge.sources.messages import read_message_folder
from crowdgauge.sources.tables import read_table
from crowdgauge.sources.versioned import overwrite_table
from crowdgauge.streaming.audience import AudienceStream
from crowdgauge.streaming.runner import BACKLOG, STREAM_DEFAULTS, StateMismatchError
from crowdgauge.streaming.sightings import with_reject_columns
from crowdgauge.streaming.tagging import filter_tagger, lookup_tagger
from tests.warehouse import (
    delete_last_commit,
    get_query_plan,
    collect_dicts,
    segments_union,
    collect_sorted_tuples,
    write_file,
)

# Each entry is (user IDs, batch counts, cumulative counts). Counts are all, male, 18-34 and, if cumulative, overlap.
BATCHES = [
    (range(10), (10, 5, 2), (10, 5, 2, 1)),
    ([*range(5, 20), 6, 6], (15, 7, 3), (20, 10, 4, 2)),
    ([], (0, 0, 0), (20, 10, 4, 2)),
    ([23, 25, 27], (3, 0, 0), (23, 10, 4, 2)),
    ([26, 0], (2, 2, 1), (24, 11, 5, 3)),
]


def view(user):
    return f"1;{user};{AGE_BANDS[user % 5]};{'MF'[user % 2]};time"


class FakeTopic:
    """A directory-backed message topic. Each call to `send` writes one Parquet file."""

    def __init__(self, spark, path):
        path.mkdir()
        self.stream = read_message_folder(spark, str(path), "site_views")
        self._path = path

    def send(self, *payloads):
        file_index = len(list(self._path.iterdir()))
        rows = [
            ("site_views", file_index, i, datetime(2025, 1, 1), None, payload)
            for i, payload in enumerate(payloads)
        ]
        write_file(self._path / f"{file_index}.parquet", "view_messages", rows)

    def count(self, job, tagger=None):
        job.start(
            (check_view_ids if tagger else check_views)(self.stream), BACKLOG, tagger
        ).awaitTermination()
        return job


@pytest.fixture
def topic(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "topic")


@pytest.mark.parametrize(
    "spec", [ESTIMATED, EXACT_AND_ESTIMATED], ids=["estimated", "both"]
)
def test_reports_are_correct_across_empty_batches_restarts_and_replay(
    spark, topic, output, spec
):
    for batch_id, (users, _, _) in enumerate(BATCHES):
        topic.send(*map(view, users))
        job = topic.count(AudienceStream(spark, output, spec))
        if batch_id == 1:
            delete_last_commit(output)

    reports = collect_dicts(job.reports().orderBy("batch_id"))
    for report, (users, batch_counts, cumulative_counts) in zip(
        reports, BATCHES, strict=True
    ):
        assert report["records"] == len(users)
        assert report["started_at"] < report["finished_at"]
        for mode in ["approx", "exact"] if spec.exact else ["approx"]:
            assert (
                tuple(report[f"{mode}_{name}_batch"] for name in spec.names)
                == batch_counts
            )
            assert (
                tuple(report[f"{mode}_{name}_total"] for name in spec.totals)
                == cumulative_counts
            )


def test_totals_accumulate_across_batches_in_single_run(spark, topic, tmp_path, output):
    topic.send("1;42;65+;M", "1;1;65+;F")
    topic.send("1;042;18-34;F")
    file_per_batch_stream = read_message_folder(
        spark, str(tmp_path / "topic"), None, max_batch_bytes=1
    )
    reports = []
    job = AudienceStream(spark, output, EXACT_AND_ESTIMATED, on_report=reports.append)
    job.start(check_views(file_per_batch_stream), BACKLOG).awaitTermination()

    assert [
        (report["exact_overlap_total"], report["approx_overlap_total"])
        for report in reports
    ] == [(0, 0), (1, 1)]
    assert collect_sorted_tuples(job.totals()) == [(3, 0, 2, 1, 1, 1, 2, 1, 1, 1)]
    assert not any(spark.conf.get(conf_key, None) for conf_key in STREAM_DEFAULTS)


def test_malformed_messages_fail_in_strict_mode_and_are_otherwise_quarantined(
    spark, topic, output
):
    topic.send(view(6), "1;x;65+;M", None)
    strict_job = AudienceStream(spark, output, strict=True)
    with pytest.raises(StreamingQueryException, match="Malformed input in strict mode"):
        topic.count(strict_job)
    assert strict_job.reports().isEmpty()

    job = topic.count(AudienceStream(spark, output))
    assert collect_sorted_tuples(job.totals()) == [(1, 2, 1, 1, 1, 1)]
    assert collect_sorted_tuples(
        job.rejected().select("msg_offset", "payload", "reason")
    ) == [
        (1, "1;x;65+;M", "bad_user_id"),
        (2, None, "null_payload"),
    ]


def test_counts_only_records_when_exact_and_approx_are_disabled(spark, topic, output):
    topic.send(view(1), view(1), "")
    assert collect_sorted_tuples(
        topic.count(AudienceStream(spark, output, ReportSpec(approx=False))).totals()
    ) == [(2, 1)]


@pytest.mark.parametrize("lost", ["reports", "checkpoint/state", "checkpoint"])
def test_restart_fails_when_reports_or_checkpoint_are_missing(
    spark, topic, output, lost
):
    topic.send(view(1))
    topic.count(AudienceStream(spark, output, EXACT))
    shutil.rmtree(Path(output) / lost)
    with pytest.raises(StateMismatchError):
        topic.count(AudienceStream(spark, output, EXACT))


@pytest.mark.parametrize(
    "changed",
    [EXACT_AND_ESTIMATED, ReportSpec(precision=10)],
    ids=["switch", "precision"],
)
def test_restart_fails_when_report_spec_changes(spark, topic, output, changed):
    topic.send(view(1))
    topic.count(AudienceStream(spark, output))
    with pytest.raises(StateMismatchError, match="was started with"):
        topic.count(AudienceStream(spark, output, changed))


def test_warm_start_reads_archive_once(spark, topic, output):
    views = [(1, None, "M"), (2, "18-34", "M"), (None, "18-34", "M")]
    archive_df = constant_table(
        spark, views, "user_id int, age_band string, gender string"
    )
    job = AudienceStream(spark, output, EXACT_AND_ESTIMATED)
    job.warm_start(archive_df)
    assert collect_sorted_tuples(job.totals()) == [(0, 0, 2, 2, 1, 1, 2, 2, 1, 1)]
    topic.send("1;2;18-34;M", "1;3;65+;F")
    topic.count(job)

    restarted_job = AudienceStream(spark, output, EXACT_AND_ESTIMATED)
    restarted_job.warm_start(archive_df.filter("raise_error('read again') IS NULL"))
    topic.send("1;1;18-34;F")
    assert collect_sorted_tuples(topic.count(restarted_job).totals()) == [
        (3, 0, 3, 2, 2, 2, 3, 2, 2, 2)
    ]
    batch_counts_df = restarted_job.reports().select(
        "batch_id", "exact_all_batch", "approx_all_batch"
    )
    assert collect_sorted_tuples(batch_counts_df) == [(0, 2, 2), (1, 1, 1)]


@pytest.mark.parametrize("source", ["filters", "lookup"])
def test_id_only_views_are_tagged_by_string_key_and_counted_by_numeric_id(
    spark, topic, tmp_path, output, either_join, source
):
    rows = [
        ("7", "65+", "M"),
        ("007", "18-34", "F"),
        ("8", "18-34", "M"),
        ("9", "65+", "M"),
        ("9", "65+", "F"),
    ]
    demographics_df = constant_table(
        spark, rows, "user_key string, age_band string, gender string"
    )
    if source == "filters":
        filters_df = build_segment_filters(
            demographics_df, "user_key", DEFAULT_SEGMENTS, FilterShape()
        )
        tagger_context = filter_tagger(
            overwrite_table(filters_df, str(tmp_path / "filters")),
            list(DEFAULT_SEGMENTS),
        )
    else:
        tagger_context = lookup_tagger(demographics_df, DEFAULT_SEGMENTS)

    with tagger_context as tagger:
        shutil.rmtree(tmp_path / "filters", ignore_errors=True)
        for payloads in (
            ["1;7"] * 5 + ["1;08", "1;x", "1;x", None],
            ["1;007", "1;9;18-34;F"],
            ["broken"],
        ):
            topic.send(*payloads)
            job = topic.count(
                AudienceStream(spark, output, EXACT_AND_ESTIMATED), tagger
            )
        uses_stream_static_join = "Join" in get_query_plan(
            tagger(with_reject_columns(check_view_ids(topic.stream)))
        )
    assert uses_stream_static_join == (either_join == "shuffle")
    assert collect_sorted_tuples(job.totals()) == [(8, 4, 3, 2, 1, 1, 3, 2, 1, 1)]


def test_incremental_counts_sum_to_exact_totals(spark, warehouse):
    (expected,) = warehouse.rows(streams_sql.TOPIC_TOTALS)
    user_reports = collect_dicts(
        streams.stream_running_exact(spark, warehouse.path, batch_bytes=1).orderBy(
            "batch_id"
        )
    )
    overlap_reports = collect_dicts(
        streams.stream_running_exact_overlap(
            spark, warehouse.path, batch_bytes=1
        ).orderBy("batch_id")
    )

    assert sum(row["records"] for row in user_reports) == expected["records"]
    for name in EXACT.totals:
        reports = overlap_reports if name == "overlap" else user_reports
        new_user_counts = [row[f"exact_{name}_new"] for row in reports]
        assert [row[f"exact_{name}_total"] for row in reports] == list(
            accumulate(new_user_counts)
        )
        assert sum(new_user_counts) == expected[f"exact_{name}_total"]


@pytest.mark.parametrize(
    "job", [streams.stream_running_approx, streams.stream_running_approx_overlap]
)
def test_final_estimates_match_exact_totals_within_tolerance(spark, warehouse, job):
    (expected,) = warehouse.rows(streams_sql.TRUE_TOPIC_TOTALS)
    reports = collect_dicts(
        job(spark, warehouse.path, batch_bytes=1).orderBy("batch_id")
    )

    assert len(reports) == len(
        read_table(spark, warehouse.path, "view_messages").inputFiles()
    )
    for final_report in reports[-1:]:
        for name in (name for name in final_report if name.endswith("_total")):
            scale = segments_union(expected) if "overlap" in name else expected[name]
            assert final_report[name] == pytest.approx(
                expected[name], abs=max(3, 0.065 * scale)
            )
