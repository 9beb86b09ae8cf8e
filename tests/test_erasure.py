from datetime import date, datetime
from pathlib import Path

import pytest

from crowdgauge.operators.erasure import AudienceState
from crowdgauge.plans.stores import erase_from_state
from crowdgauge.sources.constants import constant_table
from crowdgauge.sources.tables import SCHEMAS
from tests.warehouse import collect_sorted_tuples

# One (day of January, asset_id, user_id) tuple per page view.
VISITS = [
    (1, 5, 1),
    (1, 5, 2),
    (1, 5, 3),
    (1, None, 1),
    (1, None, 3),
    (2, 5, 1),
    (3, 5, 3),
]


@pytest.fixture
def views(spark):
    rows = [
        (asset_id, user_id, None, None, None, datetime(2025, 1, day))
        for day, asset_id, user_id in VISITS
    ]
    return constant_table(spark, rows, SCHEMAS["page_views"])


def erase(state, views_df, *user_ids):
    users_df = constant_table(
        views_df.sparkSession, [[user_id] for user_id in user_ids], "user_id bigint"
    )
    return collect_sorted_tuples(
        erase_from_state(state, views_df, users_df).drop("segment")
    )


def test_erasure_fails_when_state_is_missing(spark, views, output):
    with pytest.raises(FileNotFoundError):
        erase(AudienceState(spark, output), views, 1)


def test_erasure_changes_only_affected_sketches_and_purges_old_copies(
    spark, views, output
):
    state = AudienceState(spark, output)
    state.build(views)
    unaffected_dirs = state.sketches.folders(["2025-01-03"])

    assert erase(state, views, 1, 1, None) == [
        (date(2025, 1, 1), None, 1, 1, "rebuilt", 1),
        (date(2025, 1, 1), 5, 1, 2, "rebuilt", 2),
        (date(2025, 1, 2), 5, 1, 0, "dropped", 0),
        (date(2025, 1, 3), 5, 0, 1, "kept", 1),
    ]
    assert state.sketches.folders(["2025-01-03"]) == unaffected_dirs
    assert state.earlier_copies() == []
    partitions_on_disk = sorted(
        path.name for path in Path(output).glob("sketches/*/part=*")
    )
    assert partitions_on_disk == ["part=2025-01-01", "part=2025-01-03"]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/members/v*").select("user_id")
    ) == [(2,), (3,)]


def test_erasure_does_not_restore_previously_erased_users(spark, views, output, caplog):
    AudienceState(spark, output).build(views)
    erase(AudienceState(spark, output), views, 1)
    state = AudienceState(spark, output)

    assert (date(2025, 1, 1), 5, 1, 1, "rebuilt", 1) in erase(state, views, 2)
    assert len(state.earlier_copies()) == 5
    assert all(path in caplog.text for path in state.earlier_copies())


def test_erasure_can_be_retried_after_partial_failure(
    spark, views, output, monkeypatch
):
    state = AudienceState(spark, output)
    state.build(views)
    monkeypatch.setattr(state.members, "publish", lambda version: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        erase(state, views, 1)

    reloaded_state = AudienceState(spark, output)
    assert [row[4] for row in erase(reloaded_state, views, 1)] == [
        "rebuilt",
        "rebuilt",
        "dropped",
        "kept",
    ]
    assert reloaded_state.members.read().filter("user_id = 1").isEmpty()
