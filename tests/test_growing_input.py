"""Incremental runs over growing input produce the same result as a single run over the full input."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from crowdgauge.functions.periods import week_start
from crowdgauge.operators.newcomers import count_new_users
from crowdgauge.plans import (
    filter_probing_sql,
    segment_sources,
    segment_sources_sql,
    stores,
    stores_sql,
    streams,
    streams_sql,
)
from crowdgauge.sources.tables import read_table
from crowdgauge.sources.versioned import VersionedTable
from tests.awkward_tables import generate_edge_case_tables
from tests.warehouse import (
    Warehouse,
    assert_same_rows,
    assert_within_bounds,
    relative_error_bounds,
    collect_dicts,
    segments_union,
    collect_sorted_tuples,
    write_file,
    write_tables,
)


def run_incrementally(spark, job, table, data_dir, output):
    """Run the job after the first file, after the second, and after two more that need separate batches.

    Each file spans the full time range. The second file's modification time is years before the first's.
    """
    rows = generate_edge_case_tables()[table]
    for file_indices in ([0], [1], [2, 3]):
        for index in file_indices:
            write_file(
                path := data_dir / f"{table}.parquet" / f"{index}.parquet",
                table,
                rows[index::4],
            )
        if file_indices == [1]:
            os.utime(path, (10**9, 10**9))
        result = job(
            spark,
            str(data_dir),
            output,
            **({"batch_bytes": 1} if len(file_indices) > 1 else {}),
        )
    return result


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            streams.stream_restart_recovery,
            "view_messages",
            streams_sql.RECONCILED_TOTALS,
        ),
        (streams.stream_carry_forward, "view_messages", streams_sql.REPORT_PER_SECOND),
        (
            streams.stream_event_time_uniques,
            "view_messages",
            streams_sql.USERS_PER_VIEWING_MINUTE,
        ),
        (streams.stream_overlap_entries, "view_messages", streams_sql.OVERLAP_ENTRIES),
        (streams.stream_first_seen_users, "page_views", streams_sql.FIRST_VIEWS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_incremental_stream_tables_match_reference_sql(
    spark, awkward, tmp_path, output, job, table, statement
):
    assert_same_rows(
        run_incrementally(spark, job, table, tmp_path, output), awkward.query(statement)
    )


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_batches,
        streams.stream_running_approx,
        streams.stream_running_approx_overlap,
        streams.stream_running_exact,
        streams.stream_running_exact_overlap,
    ],
)
def test_batch_reports_match_reference_totals(spark, awkward, tmp_path, output, job):
    reports = collect_dicts(
        run_incrementally(spark, job, "view_messages", tmp_path, output).orderBy(
            "batch_id"
        )
    )
    expected = (
        awkward.rows(streams_sql.TOPIC_TOTALS)[0]
        | awkward.rows(streams_sql.TRUE_TOPIC_TOTALS)[0]
    )

    assert [report["batch_id"] for report in reports] == [0, 1, 2, 3]
    if job is streams.stream_batches:
        assert (
            sum(report["records"] for report in reports)
            == expected["records"] + expected["malformed"]
        )
    elif "records" in reports[0]:
        assert sum(report["records"] for report in reports) == expected["records"]
    for name in (name for name in reports[-1] if name.endswith("_total")):
        scale = segments_union(expected) if "overlap" in name else expected[name]
        assert reports[-1][name] == pytest.approx(
            expected[name], abs=0.065 * scale * name.startswith("approx")
        )


def test_restart_recovery_splits_one_file_into_multiple_batches(
    spark, tmp_path, output
):
    write_file(
        tmp_path / "view_messages.parquet",
        "view_messages",
        generate_edge_case_tables()["view_messages"],
    )
    streams.stream_restart_recovery(spark, str(tmp_path), output)
    assert len(list(Path(output).glob("reports/*/batch_id=*"))) > 1


def test_seen_users_bloom_filter_grows_with_weekly_loads(spark, output):
    warehouse = Warehouse(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    views = read_table(spark, warehouse.path, "page_views").withColumn(
        "week_start", week_start("received_at")
    )
    for week, active, new in sorted(
        tuple(row.values()) for row in warehouse.rows(filter_probing_sql.TRUE_NEW_USERS)
    ):
        seen_users = VersionedTable(spark, output)
        (row,) = count_new_users(
            views.filter(col("week_start") == week), "week_start", seen_users
        ).collect()
        assert row.active_users == active
        assert 0.96 * new - 20 <= row.approx_new_users <= new
    assert len(seen_users.notes()["capacities"]) > 1


def test_full_week_load_after_partial_load_does_not_double_count(
    spark, awkward, tmp_path, output
):
    partial_views = [
        view
        for view in generate_edge_case_tables()["page_views"]
        if view[-1] < datetime(2025, 3, 9, 3)
    ]
    stores.upsert_late_view_sketches(
        spark, write_tables(tmp_path / "half", page_views=partial_views).path, output
    )
    daily_counts = stores.upsert_late_view_sketches(spark, awkward.path, output)
    assert_within_bounds(
        daily_counts,
        awkward.query(stores_sql.TRUE_VIEWING_DAYS),
        ["day"],
        {"approx": relative_error_bounds(0.08)},
    )


def test_partial_week_loads_are_additive_and_idempotent(spark, tmp_path, output):
    def load_days(*days):
        views = [
            (1, day, None, None, datetime(2025, 1, 6), datetime(2025, 1, day, 12))
            for day in days
        ]
        dataset = write_tables(tmp_path / "-".join(map(str, days)), page_views=views)
        return collect_sorted_tuples(
            stores.upsert_late_view_sketches(spark, dataset.path, output)
        )

    load_days(6, 7)
    assert (
        load_days(8, 9)
        == load_days(8, 9)
        == load_days(6)
        == [(date(2025, 1, 6), 4, 3, 4)]
    )
    with pytest.raises(ValueError, match="overlaps"):
        load_days(9, 10)


def test_segment_history_handles_late_files_and_repeated_loads(
    spark, awkward, tmp_path, output
):
    lines = generate_edge_case_tables()["segment_lines"]
    partial_lines = [
        line
        for i, line in enumerate(lines)
        if line[1] <= date(2025, 1, 6 + 7 * (i % 2))
    ]
    earlier_dataset = write_tables(tmp_path / "earlier", segment_lines=partial_lines)
    segment_sources.segment_history(spark, earlier_dataset.path, output)
    segment_sources.segment_history(spark, awkward.path, output)
    loaded_version = VersionedTable(spark, f"{output}/history").current()

    history = segment_sources.segment_history(spark, awkward.path, output)
    assert_same_rows(history, awkward.query(segment_sources_sql.MEMBERSHIP_SPELLS))
    assert VersionedTable(spark, f"{output}/history").current() == loaded_version
    with pytest.raises(ValueError, match="holds later ones"):
        segment_sources.segment_history(spark, earlier_dataset.path, output)
