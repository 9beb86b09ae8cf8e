"""End-to-end tests for the CLI commands. All input lines are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.streaming import DataStreamReader

from crowdgauge.cli import main
from crowdgauge.operators.bloom_probe import keep_members
from crowdgauge.operators.erasure import AudienceState
from crowdgauge.plans import overlaps_sql, streams_sql
from crowdgauge.plans.catalog import JOBS
from crowdgauge.sources.versioned import load
from crowdgauge.streaming.feeds import FirstSeenFeed
from crowdgauge.streaming.logs import SenderLog
from crowdgauge.streaming.rollover import FilterRollover
from crowdgauge.streaming.series import ReportSeries
from tests.warehouse import assert_same_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


def text_folder(path, *lines):
    path.mkdir()
    (path / "lines.txt").write_text("\n".join(lines))
    return str(path)


def test_count_prints_each_batch(tmp_path, output, capsys):
    views_dir = text_folder(
        tmp_path / "views", "1;6;18-34;M;time", "1;06;18-34;M;time", "1;7;35-49;F;time"
    )
    main(["count", "--text-folder", views_dir, "--output", output, "--backlog"])

    header, *lines, footer = capsys.readouterr().out.splitlines()
    assert header.startswith("---Start New Batch--- 20") and footer.startswith(
        "---End Batch--- 20"
    )
    assert lines == [
        "OUT: Total records processed: 3",
        "OUT: Approx distinct ids this batch: 2",
        "OUT: Approx distinct ids overall: 2",
        "OUT: Approx distinct males this batch: 1",
        "OUT: Approx distinct males overall: 1",
        "OUT: Approx distinct 18-34s this batch: 1",
        "OUT: Approx distinct 18-34s overall: 1",
        "OUT: Approx intersection 18-34 males: 1",
    ]


@pytest.mark.parametrize("source", ["--filters", "--segment-files"])
def test_segment_files_enrich_id_only_stream(tmp_path, output, capsys, source):
    segment_args = [
        "--segment",
        "senior=age_band = '65+'",
        "--segment",
        "female=gender = 'F'",
    ]
    segments_dir = text_folder(
        tmp_path / "files", "0,65+,F", "1,65+,M", "2,18-34,F", "short"
    )
    filters_dir = str(tmp_path / "built")
    main(
        [
            "build-filters",
            "--files",
            segments_dir,
            "--output",
            filters_dir,
            "--bits",
            "9000",
            "--seed",
            "4",
            *segment_args,
        ]
    )
    assert (
        "|senior |3          |2      |9000    |5         |2   |"
        in capsys.readouterr().out
    )

    ids_dir = text_folder(tmp_path / "ids", "1;0", "1;1", "1;9")
    count_args = [
        "count",
        "--text-folder",
        ids_dir,
        "--output",
        output,
        "--backlog",
        "--exact",
        "--no-approx",
        *segment_args,
    ]
    main([*count_args, source, filters_dir if source == "--filters" else segments_dir])
    stdout = capsys.readouterr().out
    assert "OUT: Exact distinct senior overall: 2" in stdout
    assert "OUT: Exact intersection senior and female: 1" in stdout
    assert "Approx" not in stdout


def test_deliveries_are_merged_into_stored_filters(spark, tmp_path, output):
    for name, line, num_bits in [
        ("first", "1,65+,M", "9000"),
        ("second", "2,65+,M", "9000"),
        ("other", "3,65+,M", "9001"),
    ]:
        segments_dir = text_folder(tmp_path / f"{name}-files", line)
        main(
            [
                "build-filters",
                "--files",
                segments_dir,
                "--output",
                str(tmp_path / name),
                "--bits",
                num_bits,
            ]
        )

    for name in ("first", "second", "second"):
        main(["merge-filters", "--filters", str(tmp_path / name), "--output", output])
    with pytest.raises(PySparkException, match="different shapes"):
        main(
            ["merge-filters", "--filters", str(tmp_path / "other"), "--output", output]
        )
    assert collect_sorted_tuples(
        keep_members(spark.range(5), "id", load(spark, f"{output}/filters"), "male")
    ) == [(1,), (2,)]


def test_fold_delivery_extends_existing_filters(spark, tmp_path, output):
    main(
        [
            "build-filters",
            "--files",
            text_folder(tmp_path / "old", "1,65+,M"),
            "--output",
            output,
            "--bits",
            "9000",
        ]
    )
    main(
        [
            "fold-delivery",
            "--files",
            text_folder(tmp_path / "new", "3,65+,M"),
            "--output",
            output,
        ]
    )
    assert collect_sorted_tuples(
        keep_members(spark.range(5), "id", load(spark, f"{output}/filters"), "male")
    ) == [(1,), (3,)]


def test_erase_removes_user_from_state(spark, awkward, tmp_path, output):
    views_path = f"{awkward.path}/page_views.parquet"
    users_path = str(tmp_path / "users")
    AudienceState(spark, output).build(spark.read.parquet(views_path))
    spark.range(1).toDF("user_id").write.parquet(users_path)
    main(["erase", "--state", output, "--views", views_path, "--users", users_path])
    assert load(spark, f"{output}/members").filter("user_id = 0").isEmpty()


def test_count_fails_when_filters_are_missing(tmp_path, output):
    with pytest.raises(FileNotFoundError):
        main(
            [
                "count",
                "--folder",
                str(tmp_path),
                "--output",
                output,
                "--filters",
                str(tmp_path / "missing"),
            ]
        )


def test_follow_senders_stores_and_prints_each_batch(spark, awkward, output, capsys):
    main(
        [
            "follow",
            "senders",
            "--folder",
            f"{awkward.path}/view_messages.parquet",
            "--output",
            output,
            "--backlog",
        ]
    )
    assert_same_rows(
        SenderLog(spark, output).read(), awkward.query(streams_sql.VIEWS_PER_KEY)
    )
    max_views = awkward.value(f"SELECT max(views) FROM ({streams_sql.VIEWS_PER_KEY})")
    assert f"|0|{max_views}|" in capsys.readouterr().out.replace(" ", "")


def test_follow_report_series(spark, awkward, output, capsys):
    source_path = f"{awkward.path}/view_messages.parquet"
    main(
        [
            "follow",
            "report-series",
            "--folder",
            source_path,
            "--output",
            output,
            "--backlog",
        ]
    )
    assert_same_rows(
        ReportSeries(spark, output).read(), awkward.query(streams_sql.REPORT_PER_SECOND)
    )
    assert "exact_overlap_total" in capsys.readouterr().out


def test_follow_first_seen_and_filter_updates(spark, tmp_path, output):
    source_args = [
        "--text-folder",
        text_folder(
            tmp_path / "views", "5;1;65+;M", "4;01;65+;F", "x;2;65+;F", "broken"
        ),
    ]
    main(
        [
            "follow",
            "first-seen",
            *source_args,
            "--output",
            f"{output}/feed",
            "--backlog",
        ]
    )
    main(
        [
            "follow",
            "filter-updates",
            *source_args,
            "--output",
            output,
            "--backlog",
            "--capacity",
            "10",
        ]
    )

    feed_df = FirstSeenFeed(spark, f"{output}/feed").read()
    assert collect_sorted_tuples(feed_df.select("user_id", "first_asset_id")) == [
        (1, 4),
        (2, None),
    ]
    assert collect_sorted_tuples(
        keep_members(spark.range(5), "id", load(spark, f"{output}/filters"), "male")
    ) == [(1,)]


def test_rollover_stream_uses_published_filters(spark, tmp_path, output):
    (segment_file := tmp_path / "segments-20000103.csv").write_text("1,18-34,M")
    main(["publish-filters", "--files", str(segment_file), "--output", str(tmp_path)])
    source_args = ["--text-folder", text_folder(tmp_path / "ids", "5;1", "5;2")]
    main(
        [
            "follow",
            "filter-rollover",
            *source_args,
            "--filters",
            str(tmp_path),
            "--output",
            output,
            "--backlog",
        ]
    )
    assert collect_sorted_tuples(
        FilterRollover(spark, output, str(tmp_path))
        .read()
        .select("all_total", "male_total")
    ) == [(2, 1)]


@pytest.mark.parametrize(
    ("flags", "start"),
    [
        ([], "latest"),
        (["--backlog"], "earliest"),
        (["--backlog", "--kafka-option", "startingOffsets={}"], "{}"),
    ],
)
def test_kafka_backlog_defaults_to_earliest_offset(monkeypatch, output, flags, start):
    def abort_before_connecting(reader, **options):
        raise ConnectionAbortedError(options)

    monkeypatch.setattr(DataStreamReader, "options", abort_before_connecting)
    with pytest.raises(ConnectionAbortedError) as exc_info:
        main(
            [
                "count",
                "--brokers",
                "broker:9092",
                "--topics",
                "a, b",
                "--output",
                output,
                *flags,
            ]
        )
    expected = {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "a,b",
        "startingOffsets": start,
    }
    assert exc_info.value.args == (expected,)


def test_report_and_show(spark, awkward, output, capsys):
    source_args = [
        "--table",
        f"{awkward.path}/events.parquet",
        "--time",
        "ts",
        "--period",
        "week",
    ]
    main(
        [
            "report",
            *source_args,
            "--segment",
            "even=user_id % 2 = 0",
            "--exact",
            "--no-approx",
            "--output",
            output,
        ]
    )
    user_count = awkward.value(
        "SELECT count(DISTINCT user_id) FROM events WHERE ts IS NOT NULL AND user_id % 2 = 0"
    )
    assert (
        load(spark, f"{output}/report").orderBy("period").tail(1)[0].exact_even_total
        == user_count
    )

    main(["show", f"{output}/log"])
    assert f"{output}/log/v0-" in capsys.readouterr().out


def test_run_forwards_job_options_and_stores_result(spark, awkward, output):
    main(
        [
            "run",
            "similar_assets",
            "--data",
            awkward.path,
            "--output",
            output,
            "--limit",
            "2",
        ]
    )
    expected = awkward.query(
        f"SELECT * FROM ({overlaps_sql.SIMILAR_ASSETS}) WHERE place <= 2"
    )
    assert_same_rows(load(spark, f"{output}/result"), expected)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
