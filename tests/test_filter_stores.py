"""Tests for Bloom filters persisted by one job and loaded by another. All input lines are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from crowdgauge.operators.bloom_build import compare_filters
from crowdgauge.plans import filter_building, filter_probing, streams, streams_sql
from crowdgauge.sources.filter_store import FilterStore
from crowdgauge.sources.messages import stream_parquet
from crowdgauge.sources.tables import SCHEMAS, read_table
from crowdgauge.streaming.rollover import FilterRollover
from crowdgauge.streaming.runner import StateMismatchError
from tests.awkward_tables import generate_edge_case_tables
from tests.warehouse import (
    assert_same_rows,
    delete_last_commit,
    collect_sorted_tuples,
    write_file,
    write_tables,
)


def make_delivery_rows(day, *lines):
    return [("lines.csv", date(2025, 1, day), line) for line in lines]


def send_ids(tables, *user_ids):
    messages_dir = Path(tables.path) / "id_messages.parquet"
    messages = [
        ("site_view_ids", 0, user_id, datetime(2025, 1, 1), None, f"1;{user_id}")
        for user_id in user_ids
    ]
    write_file(
        messages_dir / f"{len(list(messages_dir.iterdir()))}.parquet",
        "id_messages",
        messages,
    )


def test_load_filters_reads_only_requested_segment_files(spark, awkward, output):
    filter_building.save_filters(spark, awkward.path, output)
    for name in ("male", "Ünder 12", "18-34/M", ""):
        loaded_df = filter_building.load_filters(spark, awkward.path, output, name)
        assert collect_sorted_tuples(
            spark.read.parquet(*loaded_df.inputFiles()).select("segment").distinct()
        ) == [(name,)]
    with pytest.raises(LookupError, match="nope"):
        filter_building.load_filters(spark, awkward.path, output, "nope")


@pytest.mark.parametrize(
    "job",
    [
        filter_probing.bloom_tag,
        filter_probing.filter_flagged,
        filter_probing.bloom_semi_join,
        streams.stream_bloom_report,
        streams.stream_bloom_exact_report,
        streams.stream_filter_rollover,
    ],
)
def test_job_fails_when_filters_are_missing(spark, awkward, tmp_path, output, job):
    with pytest.raises(FileNotFoundError):
        job(spark, awkward.path, output, filters=str(tmp_path / "missing"))


def test_stream_uses_merged_filters(spark, awkward, tmp_path, output):
    filter_building.merge_filters(spark, awkward.path, str(tmp_path / "merged"))
    totals_df = streams.stream_bloom_exact_report(
        spark, awkward.path, output, filters=str(tmp_path / "merged")
    )
    assert_same_rows(totals_df, awkward.query(streams_sql.ENRICHED_ID_TOTALS))
    assert not FilterStore(spark, output).exists()


def test_resumed_stream_is_pinned_to_initial_filter_version(spark, tmp_path, output):
    tables = write_tables(
        tmp_path / "data", segment_lines=make_delivery_rows(6, "1,65+,M", "2,65+,M")
    )
    other_tables = write_tables(
        tmp_path / "other", segment_lines=make_delivery_rows(6, "3,18-34,F")
    )
    send_ids(tables, 1)
    streams.stream_bloom_exact_report(spark, tables.path, output)
    filter_building.build_filters(spark, other_tables.path, output)
    send_ids(tables, 2, 3)

    assert collect_sorted_tuples(
        streams.stream_bloom_exact_report(spark, tables.path, output)
    ) == [(3, 3, 2, 0, 0)]
    assert FilterStore(spark, output).table.numbers() == [0, 1]
    filter_building.store_provider_filters(spark, other_tables.path, other_tables.path)
    with pytest.raises(StateMismatchError, match="was started with"):
        streams.stream_bloom_exact_report(
            spark, tables.path, output, filters=other_tables.path
        )


def test_resumed_lookup_does_not_reload_segment_files(spark, tmp_path, output):
    tables = write_tables(
        tmp_path / "data", segment_lines=make_delivery_rows(6, "1,65+,M")
    )
    streams.stream_lookup_report(spark, tables.path, output)
    write_file(
        Path(tables.path) / "segment_lines.parquet" / "late.parquet",
        "segment_lines",
        make_delivery_rows(13, "2,65+,M"),
    )
    send_ids(tables, 1, 2)
    assert collect_sorted_tuples(
        streams.stream_lookup_report(spark, tables.path, output)
    ) == [(2, 2, 1, 0, 0)]


def test_merging_delivery_preserves_stored_shape_and_is_idempotent(
    spark, tmp_path, output
):
    (first_file := tmp_path / "first.csv").write_text("1,65+,M\n2,18-34,M\n")
    (second_file := tmp_path / "second.csv").write_text(
        "2,65+,M\n3,65+,M\n3,65+,M\nshort\n"
    )
    with pytest.raises(FileNotFoundError):
        filter_building.merge_files_into_filters(spark, str(second_file), output)
    filter_building.build_filters_from_files(
        spark, str(first_file), output, num_bits=9000, seed=4
    )
    store = FilterStore(spark, output)
    with pytest.raises(PySparkException, match="strict mode"):
        filter_building.merge_files_into_filters(
            spark, str(second_file), output, strict=True
        )
    assert store.table.numbers() == [0]

    summary_df = filter_building.merge_files_into_filters(
        spark, str(second_file), output
    )
    assert collect_sorted_tuples(summary_df) == [
        ("age_18_34", 9000, 0, 0, 1, 1),
        ("male", 9000, 2, 1, 1, 2),
    ]
    first_merge_df = store.load()
    filter_building.merge_files_into_filters(spark, str(second_file), output)
    assert collect_sorted_tuples(compare_filters(first_merge_df, store.load())) == [
        ("age_18_34", 0),
        ("male", 0),
    ]


def test_rollover_handles_incremental_out_of_order_input_and_batch_replay(
    spark, awkward, tmp_path, output
):
    tables = generate_edge_case_tables()
    write_file(
        tmp_path / "segment_lines.parquet", "segment_lines", tables["segment_lines"]
    )
    latest_first = sorted(tables["page_views"], key=lambda view: view[-1], reverse=True)
    for batch_index, views in enumerate(
        (latest_first[:900], latest_first[900::2], latest_first[901::2])
    ):
        write_file(
            tmp_path / "page_views.parquet" / f"{batch_index}.parquet",
            "page_views",
            views,
        )
        reports_df = streams.stream_filter_rollover(spark, str(tmp_path), output)
        if batch_index == 1:
            delete_last_commit(output)

    assert_same_rows(
        reports_df, awkward.query(streams_sql.TRUE_USERS_PER_FILTER_VERSION)
    )
    assert FilterStore(spark, output).table.numbers() == list(range(reports_df.count()))


def test_rollover_report_is_empty_before_first_delivery(spark, empty):
    assert streams.stream_filter_rollover(spark, empty.path).isEmpty()


def test_running_stream_switches_to_new_filter_version(spark, tmp_path, output):
    def publish_filters(lines):
        tables = write_tables(tmp_path / f"lines-{len(lines)}", segment_lines=lines)
        filter_building.publish_deliveries(
            read_table(spark, tables.path, "segment_lines"), str(tmp_path)
        )

    def write_views(*visits):
        views = [
            (1, user_id, None, None, None, datetime(2025, 1, day))
            for day, user_id in visits
        ]
        write_file(tmp_path / "draft.parquet", "page_views", views)
        (tmp_path / "draft.parquet").rename(
            tmp_path / "views" / f"{visits[0][0]}.parquet"
        )

    (tmp_path / "views").mkdir()
    publish_filters(first_delivery := make_delivery_rows(6, "1,65+,M"))
    write_views((5, 1), (7, 1), (7, None))
    job = FilterRollover(spark, output, str(tmp_path))
    query = job.start(
        stream_parquet(spark, str(tmp_path / "views"), SCHEMAS["page_views"]),
        "0 seconds",
    )
    try:
        query.processAllAvailable()
        publish_filters(first_delivery + make_delivery_rows(13, "1,18-34,F"))
        write_views((14, 1), (14, 2))
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_sorted_tuples(job.read()) == [
        (date(2025, 1, 6), 0, 1, 1, 1, 0, 1, 1, 0, 0),
        (date(2025, 1, 13), 1, 2, 2, 0, 1, 2, 1, 1, 1),
    ]
    assert collect_sorted_tuples(job.rejected().select("reason")) == [
        ("before_first_filters",),
        ("no_user",),
    ]


def test_rollover_loads_filters_only_when_version_becomes_active(
    spark, tmp_path, output, monkeypatch, either_join
):
    lines = [("a", date(2025, 1, 1), "1,18-34,M"), ("b", date(2025, 1, 8), "1,65+,F")]
    schema = "file_name string, delivered_on date, line string"
    filter_building.publish_deliveries(
        spark.createDataFrame(lines, schema), str(tmp_path)
    )
    (tmp_path / "page_views.parquet").mkdir()
    for day in (2, 3, 9):
        views = [
            (1, user_id, None, None, None, datetime(2025, 1, day))
            for user_id in (1, day)
        ]
        write_file(
            tmp_path / "page_views.parquet" / f"{day}.parquet", "page_views", views
        )
    versions_per_load = []
    original_load = FilterRollover._load
    monkeypatch.setattr(
        FilterRollover,
        "_load",
        lambda job, versions: versions_per_load.append(len(versions))
        or original_load(job, versions),
    )

    reports_df = streams.stream_filter_rollover(
        spark, str(tmp_path), output, str(tmp_path), batch_bytes=1
    )
    assert collect_sorted_tuples(
        reports_df.select("all_total", "records", "male_users", "male_total")
    ) == [(3, 4, 1, 1), (4, 2, 0, 1)]
    assert versions_per_load == [1, 2]
