"""Tests for wire format parsing. All input lines, including the malformed ones, are synthetic."""

import json
import os
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from crowdgauge.functions.fields import parse_wire_time
from crowdgauge.operators import parsing
from crowdgauge.plans import records
from crowdgauge.sources.constants import constant_table
from crowdgauge.sources.messages import decode_kafka_records, parse_topic_names
from crowdgauge.sources.text import read_segment_files
from crowdgauge.sources.versioned import VersionedTable, load
from tests.warehouse import collect_sorted_tuples, write_tables

# Payload, then the expected user ID or rejection reason when parsed as a full view and as an ID-only view.
PAYLOADS = [
    ("1;7;35-49;F", 7, 7),
    ("1;7;35-49;F;time;extra", 7, 7),
    ("1;-7;35-49;F;time", -7, -7),
    ("1;+007;35-49;F;time", 7, 7),
    (";7;;;time", 7, 7),
    ("1;-9223372036854775808;;F", -(2**63), -(2**63)),
    (f"1;{'0' * 40}9223372036854775807;;F", 2**63 - 1, 2**63 - 1),
    ("1;7;35-49;;", "too_few_fields", 7),
    ("1;7", "too_few_fields", 7),
    ("1;x", "too_few_fields", "bad_user_id"),
    ("1;", "too_few_fields", "too_few_fields"),
    ("", "too_few_fields", "too_few_fields"),
    (None, "null_payload", "null_payload"),
    ("1;;35-49;F", "bad_user_id", "bad_user_id"),
    ("1; 7;35-49;F", "bad_user_id", "bad_user_id"),
    ("1;7\n;35-49;F", "bad_user_id", "bad_user_id"),
    ("1;7.0;35-49;F", "bad_user_id", "bad_user_id"),
    ("1;٧;35-49;F", "bad_user_id", "bad_user_id"),
    ('"a;b";7;35-49;F', "bad_user_id", "bad_user_id"),
    ("1;9223372036854775808;35-49;F", "user_id_overflow", "user_id_overflow"),
]


@pytest.mark.parametrize(
    ("check", "column"), [(parsing.check_views, 1), (parsing.check_view_ids, 2)]
)
def test_payload_validation_returns_user_id_or_rejection_reason(spark, check, column):
    validated = check(
        constant_table(spark, [case[:1] for case in PAYLOADS], "payload string")
    )
    results = {row.payload: row.reason or row.user_id for row in validated.collect()}
    assert results == {case[0]: case[column] for case in PAYLOADS}


def test_preserves_raw_field_values(spark):
    messages = constant_table(
        spark, [[" a;007;;m ;;x"], ["b;7;65+;F;"]], "payload string"
    )
    views = parsing.check_views(messages).select(
        "asset_id", "user_key", "age_band", "gender", "ts_raw"
    )
    assert collect_sorted_tuples(views) == [
        (" a", "007", "", "m ", ""),
        ("b", "7", "65+", "F", None),
    ]


def test_parses_only_valid_timestamps_in_exact_format(spark):
    valid = {
        "20240229 235959": datetime(2024, 2, 29, 23, 59, 59),
        "20250309 023000": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        "20250229 120000",
        "20251301 120000",
        "20250210 235960",
        "20250210 240000",
        "2025021 120000",
        "",
        None,
    ]
    raw_df = constant_table(
        spark, [[text] for text in [*valid, *invalid]], "text string"
    )
    assert dict(
        raw_df.select("text", parse_wire_time("text")).collect()
    ) == valid | dict.fromkeys(invalid)


@pytest.mark.parametrize(
    "job", [records.parse_views, records.parse_view_ids, records.parse_segments]
)
def test_strict_jobs_fail_on_malformed_input_only(spark, awkward, tmp_path, job):
    with pytest.raises(PySparkException, match="Malformed input in strict mode"):
        job(spark, awkward.path, strict=True)

    message = ("site_views", 0, 0, datetime(2025, 1, 1), None, "1;7;18-34;M")
    line = ("a.csv", date(2025, 1, 1), "7,18-34,M")
    valid_dataset = write_tables(
        tmp_path, view_messages=[message], id_messages=[message], segment_lines=[line]
    )
    assert job(spark, valid_dataset.path, strict=True).count() == 1


@pytest.mark.parametrize(
    ("job", "source", "table"),
    [
        (records.parse_view_ids, "id_messages", "ids"),
        (records.parse_segments, "segment_lines", "segments"),
        (records.write_view_lines, "page_views", "lines"),
        (records.write_segments, "user_profiles", "lines"),
    ],
)
def test_accepted_and_rejected_counts_sum_to_input_after_rerun(
    spark, awkward, output, job, source, table
):
    job(spark, awkward.path, output)
    accepted_count = job(spark, awkward.path, output).count()
    rejected_count = load(spark, f"{output}/{table}", ["rejected"]).count()
    assert rejected_count > 0
    assert accepted_count + rejected_count == awkward.value(
        f"SELECT count(*) FROM {source}"
    )


def test_quarantine_writes_counts_by_reason(spark, awkward, output):
    quarantined = records.quarantine_view_lines(spark, awkward.path, output)
    assert collect_sorted_tuples(
        load(spark, f"{output}/reasons")
    ) == collect_sorted_tuples(quarantined.groupBy("reason").count())


def test_extracts_are_partitioned_by_segment(spark, awkward, output):
    views = records.filter_segment(spark, awkward.path, output)
    (partition_dir,) = VersionedTable(spark, f"{output}/extracts").folders(["male"])
    assert collect_sorted_tuples(
        spark.read.parquet(partition_dir)
    ) == collect_sorted_tuples(views.filter("segment = 'male'"))


def test_exported_profiles_round_trip(spark, tmp_path, output):
    profiles = [(1, "18-34", "M"), (-2, None, ' "F'), (3, "65+", None), (4, "a,b", "M")]
    records.write_segments(
        spark, write_tables(tmp_path, user_profiles=profiles).path, output
    )
    exported = VersionedTable(spark, f"{output}/lines")

    loaded = records.load_segment_files(spark, exported.folders(["accepted"]), output)
    assert collect_sorted_tuples(loaded.select("user_key", "age_band", "gender")) == [
        ("-2", "", ' "F'),
        ("1", "18-34", "M"),
    ]
    assert collect_sorted_tuples(
        load(spark, f"{output}/segments", ["rejected"]).select("line")
    ) == [("3,65+,",)]
    assert json.loads(exported.read(["rejected"]).first().line)["age_band"] == "a,b"


def test_segment_file_date_uses_filename_or_falls_back_to_mtime(spark, tmp_path):
    for name in ("segments-20241202-0.csv", "a b+c.csv", "x-20241340.csv"):
        (tmp_path / name).write_text('"7,18-34",M\n')
        os.utime(tmp_path / name, (86400, 86400))
    assert collect_sorted_tuples(read_segment_files(spark, str(tmp_path))) == [
        ("a b+c.csv", date(1970, 1, 2), '"7,18-34",M'),
        ("segments-20241202-0.csv", date(2024, 12, 2), '"7,18-34",M'),
        ("x-20241340.csv", date(1970, 1, 2), '"7,18-34",M'),
    ]


def test_decodes_kafka_records_with_utc_timestamps(spark):
    record = spark.sql(
        "SELECT 't' AS topic, 2 AS partition, 5L AS offset, timestamp_micros(1741487400000001) AS timestamp, "
        "binary(NULL) AS key, binary('1;7') AS value"
    )
    assert collect_sorted_tuples(decode_kafka_records(record)) == [
        ("t", 2, 5, datetime(2025, 3, 9, 2, 30, 0, 1), None, "1;7")
    ]


def test_parses_topic_names_and_rejects_empty_list():
    assert parse_topic_names("site_views, app_views,") == ["site_views", "app_views"]
    with pytest.raises(ValueError, match="at least one topic"):
        parse_topic_names(",")
