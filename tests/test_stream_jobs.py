"""The remaining streaming jobs produce the same table regardless of batch boundaries and restarts."""

from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from crowdgauge.functions.bloom import FilterShape
from crowdgauge.functions.periods import HOUR
from crowdgauge.functions.segments import DEFAULT_SEGMENTS
from crowdgauge.operators.bloom_build import build_segment_filters, compare_filters
from crowdgauge.plans import streams, streams_sql
from crowdgauge.sources.messages import stream_parquet, filter_by_topics
from crowdgauge.sources.tables import SCHEMAS, read_table
from crowdgauge.streaming.event_time import ViewingMinutes
from crowdgauge.streaming.feeds import FirstSeenFeed, OverlapFeed
from crowdgauge.streaming.filter_updates import FilterUpdates
from crowdgauge.streaming.live_tables import AssetUniques, PeriodUniques, SlidingUniques
from crowdgauge.streaming.logs import MessageArchive, SenderLog
from crowdgauge.streaming.runner import BACKLOG
from crowdgauge.streaming.series import ReportSeries
from tests.awkward_tables import DST_GAP_START, generate_edge_case_tables
from tests.warehouse import (
    assert_same_rows,
    assert_within_bounds,
    delete_last_commit,
    relative_error_bounds,
    collect_dicts,
    segments_union,
    collect_sorted_tuples,
    write_file,
)

# The first batch is empty, two boundaries fall within one second, and the last precedes a long gap in events.
BATCH_BOUNDARIES = [
    DST_GAP_START + timedelta(seconds=seconds)
    for seconds in (-1e8, 405.000001, 405.5, 1000)
]


def stream_with_replays(spark, source_dir, output, job_factory, table):
    """Stream a table in batches, restarting the job before each batch and replaying every second one."""
    time_index = -1 if table == "page_views" else 3
    rows = generate_edge_case_tables()[table]
    for batch_index, (start, end) in enumerate(
        pairwise([datetime.min, *BATCH_BOUNDARIES, datetime.max])
    ):
        write_file(
            source_dir / f"{batch_index}.parquet",
            table,
            [row for row in rows if start <= row[time_index] < end],
        )
        stream = stream_parquet(spark, str(source_dir), SCHEMAS[table])
        job = job_factory(spark, output)
        job.start(
            filter_by_topics(
                stream, "site_views" if table == "view_messages" else None
            ),
            BACKLOG,
        ).awaitTermination()
        if batch_index % 2:
            delete_last_commit(output)
    return job


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (ReportSeries, "view_messages", streams_sql.REPORT_PER_SECOND),
        (OverlapFeed, "view_messages", streams_sql.OVERLAP_ENTRIES),
        (FirstSeenFeed, "page_views", streams_sql.FIRST_VIEWS),
        (SenderLog, "view_messages", streams_sql.VIEWS_PER_KEY),
        (
            MessageArchive,
            "view_messages",
            "SELECT * EXCLUDE (msg_key) FROM view_messages WHERE topic = 'site_views'",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_exact_tables_match_reference_sql(
    spark, awkward, tmp_path, output, job, table, statement
):
    stored = stream_with_replays(spark, tmp_path / "source", output, job, table).read()
    assert_same_rows(stored.drop("batch_id"), awkward.query(statement))


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (AssetUniques, "view_messages", streams_sql.TRUE_ASSET_TOTALS),
        (PeriodUniques, "view_messages", streams_sql.TRUE_USERS_PER_SECOND),
        (SlidingUniques, "id_messages", streams_sql.TRUE_SLIDING_USERS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_estimated_tables_are_within_error_bounds(
    spark, awkward, tmp_path, output, job, table, statement
):
    stored = stream_with_replays(spark, tmp_path / "source", output, job, table).read()
    bounds = {
        "approx_overlap": relative_error_bounds(0.08, segments_union),
        "approx": relative_error_bounds(0.08),
    }
    assert_within_bounds(stored, awkward.query(statement), stored.columns[:1], bounds)


def test_every_message_is_counted_in_a_viewing_minute_or_rejected(
    spark, awkward, tmp_path, output
):
    job = stream_with_replays(
        spark, tmp_path / "source", output, ViewingMinutes, "view_messages"
    )
    expected = awkward.query(streams_sql.USERS_PER_VIEWING_MINUTE)
    assert_same_rows(job.read(), expected)

    reason_counts = dict(job.rejected().groupBy("reason").count().collect())
    message_count = awkward.value(
        "SELECT count(*) FROM view_messages WHERE topic = 'site_views'"
    )
    assert {"untimed", "stale", "future", "bad_user_id"} <= reason_counts.keys()
    assert (
        sum(reason_counts.values()) + sum(expected["records"].to_pylist())
        == message_count
    )


def test_streaming_bloom_filters_match_batch_build(spark, awkward, tmp_path, output):
    shape = FilterShape(100_000)
    job = stream_with_replays(
        spark,
        tmp_path / "source",
        output,
        lambda *args: FilterUpdates(*args, shape),
        "page_views",
    )
    batch_filters = build_segment_filters(
        read_table(spark, awkward.path, "page_views"),
        "user_id",
        DEFAULT_SEGMENTS,
        shape,
    )

    assert collect_sorted_tuples(compare_filters(job.read(), batch_filters)) == [
        ("age_18_34", 0),
        ("male", 0),
    ]
    assert_same_rows(
        job.views_added(),
        awkward.query(streams_sql.TRUE_UPDATED_FILTERS).select(["segment", "views"]),
    )


def send_messages_sequentially(spark, source_dir, job, hours):
    for offset, hour in enumerate(hours):
        timestamp = datetime(2025, 1, 1, hour)
        message = (
            "site_views",
            0,
            offset,
            timestamp,
            None,
            f"1;7;18-34;M;{timestamp:%Y%m%d %H%M%S}",
        )
        write_file(source_dir / f"{offset}.parquet", "view_messages", [message])
        job.start(
            stream_parquet(spark, str(source_dir), SCHEMAS["view_messages"]), BACKLOG
        ).awaitTermination()


def test_late_views_for_expired_window_are_rejected_as_overdue(spark, tmp_path, output):
    job = ViewingMinutes(spark, output)
    send_messages_sequentially(spark, tmp_path / "source", job, hours=[1, 3, 3, 1])
    assert collect_sorted_tuples(
        job.read().select("period", "records", "all_users")
    ) == [
        (datetime(2025, 1, 1, 1), 1, 1),
        (datetime(2025, 1, 1, 3), 2, 1),
    ]
    assert collect_sorted_tuples(job.rejected().select("msg_offset", "reason")) == [
        (3, "overdue")
    ]


def test_report_series_recomputes_only_from_earliest_affected_period(
    spark, tmp_path, output
):
    updated_row_counts = []
    job = ReportSeries(
        spark,
        output,
        grain=HOUR,
        on_batch=lambda df: updated_row_counts.append(df.count()),
    )
    send_messages_sequentially(spark, tmp_path / "source", job, hours=[3, 5, 6, 4, 1])

    hours = collect_sorted_tuples(
        job.read().selectExpr(
            "hour(period)", "records", "exact_all_batch", "exact_overlap_total"
        )
    )
    assert hours == [
        (1, 1, 1, 1),
        (2, 0, 0, 1),
        (3, 1, 1, 1),
        (4, 1, 1, 1),
        (5, 1, 1, 1),
        (6, 1, 1, 1),
    ]
    assert updated_row_counts == [1, 3, 2, 3, 6]


def test_out_of_order_view_updates_feed_without_reemitting_user(
    spark, tmp_path, output
):
    job = OverlapFeed(spark, output)
    send_messages_sequentially(spark, tmp_path / "source", job, hours=[3, 1, 2])
    assert collect_sorted_tuples(job.emitted().select("user_id", "entered_at")) == [
        (7, datetime(2025, 1, 1, 3))
    ]
    assert collect_sorted_tuples(job.read().select("user_id", "entered_at")) == [
        (7, datetime(2025, 1, 1, 1))
    ]


def test_timed_batches_count_each_message_exactly_once(spark, warehouse):
    batches = collect_dicts(
        streams.stream_batches(spark, warehouse.path, batch_bytes=1).orderBy("batch_id")
    )
    message_count = warehouse.value(
        "SELECT count(*) FROM view_messages WHERE topic = 'site_views'"
    )
    timestamps = [
        batch[name] for batch in batches for name in ("started_at", "finished_at")
    ]

    assert sum(batch["records"] for batch in batches) == message_count
    assert len(batches) == len(
        read_table(spark, warehouse.path, "view_messages").inputFiles()
    )
    assert timestamps == sorted(timestamps)
    assert not spark.streams.active
