from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from crowdgauge.operators.upsert import KeyedTable, upsert_buckets
from crowdgauge.plans import stores, stores_sql
from crowdgauge.sources.bucketed import BucketedTable
from crowdgauge.sources.constants import constant_table
from crowdgauge.sources.scratch import materialize, get_shared_root
from crowdgauge.sources.versioned import VersionedTable, load, overwrite_table
from tests.awkward_tables import generate_edge_case_tables
from tests.warehouse import (
    assert_same_rows,
    assert_within_bounds,
    relative_error_bounds,
    collect_sorted_tuples,
    write_tables,
)


def make_counter_table(spark, path, **options):
    return KeyedTable(
        VersionedTable(spark, path, **options),
        ["id"],
        {"count": F.sum},
        expr("id div 10"),
    )


def counts(spark, *ids):
    return constant_table(spark, [(key, 1) for key in ids], "id bigint, count bigint")


def test_failed_write_leaves_table_unchanged(spark, output):
    overwrite_table(spark.range(3), output)
    with pytest.raises(PySparkException, match="lost"):
        overwrite_table(
            spark.range(0, 100, 1, 4).selectExpr(
                "if(id = 99, raise_error('lost'), id) AS id"
            ),
            output,
        )
    assert load(spark, output).count() == 3
    assert (
        overwrite_table(spark.range(5), output).count()
        == load(spark, output).count()
        == 5
    )


def test_loading_missing_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        load(spark, output)


def test_publish_fails_after_concurrent_commit(spark, output):
    table = VersionedTable(spark, output)
    staged = table.stage(spark.range(1))
    overwrite_table(spark.range(2), output)
    with pytest.raises(FileExistsError):
        table.publish(staged)


def test_upsert_rewrites_only_affected_partitions(spark, output):
    table = make_counter_table(spark, output)
    table.upsert(counts(spark, 1, 11))
    unaffected_dirs = table.storage.folders(["0"])
    table.upsert(counts(spark, 11, 12, 21))
    table.upsert(counts(spark))

    assert collect_sorted_tuples(table.storage.read()) == [
        (1, 1),
        (11, 2),
        (12, 1),
        (21, 1),
    ]
    assert table.storage.folders(["0"]) == unaffected_dirs


def test_bucketed_upsert_rewrites_only_affected_buckets(spark, output):
    table = BucketedTable(VersionedTable(spark, f"{output}/it's here"), ["id"])
    upsert_buckets(table, counts(spark, *range(100)), {"count": greatest})
    original_dirs = set(table.storage.folders())
    upsert_buckets(
        table,
        counts(spark, 7).withColumn("count", col("count") + 1),
        {"count": greatest},
    )

    assert collect_sorted_tuples(table.storage.read()) == [
        (key, 1 + (key == 7)) for key in range(100)
    ]
    assert len(original_dirs - set(table.storage.folders())) == 1 < len(original_dirs)
    assert not spark.catalog.listTables()


def test_writer_expires_only_its_own_old_versions(spark, output):
    make_counter_table(spark, output).upsert(counts(spark, 1, 11))
    previous_run_paths = set(Path(output).rglob("*"))
    table = make_counter_table(spark, output, keep=2)
    table.upsert(counts(spark, 1, 21))
    for _ in range(4):
        table.upsert(counts(spark, 1))

    assert collect_sorted_tuples(table.storage.read()) == [(1, 6), (11, 1), (21, 1)]
    assert previous_run_paths <= set(Path(output).rglob("*"))
    assert sorted(
        path.parent.name.split("-")[0] for path in Path(output).glob("*/part=0")
    ) == ["v0", "v4", "v5"]


def test_materialize_writes_under_shared_root(spark):
    assert all(
        get_shared_root(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_rerun_overwrites_sketches_only_for_input_days(spark, tmp_path, output):
    def run_job(name, *views):
        rows = [
            (1, user, None, None, None, datetime(2025, 1, day)) for day, user in views
        ]
        daily_sketches = stores.sketch_users(
            spark, write_tables(tmp_path / name, page_views=rows).path, output
        )
        return collect_sorted_tuples(daily_sketches.select("day", "approx_users"))

    run_job("first", (1, 7), (2, 7))
    assert run_job("second", (2, 8), (2, 9)) == [
        (date(2025, 1, 1), 1),
        (date(2025, 1, 2), 2),
    ]


def test_loads_are_order_independent_and_idempotent(spark, awkward, tmp_path, output):
    views = generate_edge_case_tables()["page_views"]
    later_dataset = write_tables(
        tmp_path / "later",
        page_views=[view for view in views if view[-1] >= datetime(2025, 3, 10)],
    )
    for dataset in (later_dataset, awkward):
        members = stores.merge_user_sets(spark, dataset.path, output)
        daily_counts = stores.upsert_late_view_sketches(spark, dataset.path, output)

    assert_same_rows(members, awkward.query(stores_sql.MEMBER_SPANS))
    assert_within_bounds(
        daily_counts,
        awkward.query(stores_sql.TRUE_VIEWING_DAYS),
        ["day"],
        {"approx": relative_error_bounds(0.08)},
    )
