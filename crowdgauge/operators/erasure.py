"""Persist audience state and erase users from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, struct

from crowdgauge.functions.segments import (
    DEFAULT_SEGMENTS,
    ALL_USERS_SEGMENT,
    Segments,
    with_all_users_segment,
)
from crowdgauge.operators.joins import lookup_join
from crowdgauge.operators.rules import explode_by_segment
from crowdgauge.operators.sketch_store import build_segment_sketches
from crowdgauge.sources.scratch import materialize
from crowdgauge.sources.versioned import VersionedTable

SKETCH_KEY = ("day", "asset_id", "segment")


class ErasureError(RuntimeError):
    """Raised when a user marked for erasure would remain in the state."""


class AudienceState:
    """Each segment's exact `members`, and `sketches` of its users per day and asset, stored in one folder."""

    def __init__(
        self, spark: SparkSession, folder: str, segments: Segments = DEFAULT_SEGMENTS
    ) -> None:
        self._segments = segments
        self.members = VersionedTable(spark, f"{folder}/members", keep=1)
        self.sketches = VersionedTable(spark, f"{folder}/sketches", keep=1)

    def exists(self) -> bool:
        return bool(self.members.current() and self.sketches.current())

    def build(self, views: DataFrame) -> None:
        views = _identified_views_with_day(views)
        self.sketches.replace(self._sketch(views).hint("rebalance", "day"), col("day"))
        self.members.replace(
            explode_by_segment(views, with_all_users_segment(self._segments))
            .select("segment", "user_id")
            .distinct()
        )

    def erase(self, views: DataFrame, users: DataFrame) -> DataFrame:
        """Erase the users, given the views that the state was built from. Fails if the state is missing.

        Sketches do not support deletion, so affected ones are rebuilt from the views of the remaining members, or
        dropped if there are none. Unaffected day partitions are not rewritten. Returns the key and `erased_users`
        count of each affected sketch. The members table is published last, so an interrupted erasure can be retried.
        """
        members = self.members.read()
        users_to_erase = materialize(users.select("user_id").dropna().distinct())
        staged_version = self.members.stage(
            lookup_join(members, users_to_erase, ["user_id"], how="left_anti")
        )
        retained_members = self.members.read(version=staged_version)
        if unerased_member := lookup_join(
            retained_members, users_to_erase, ["user_id"], how="left_semi"
        ).first():
            raise ErasureError(
                f"A listed user is still a member of {unerased_member.segment}"
            )

        is_all_users = col("segment") == ALL_USERS_SEGMENT
        views = _identified_views_with_day(views)
        matched_users = materialize(
            lookup_join(
                members.filter(is_all_users),
                users_to_erase,
                ["user_id"],
                how="left_semi",
            ).select("user_id")
        )
        matched_views = explode_by_segment(
            lookup_join(views, matched_users, ["user_id"], how="left_semi"),
            with_all_users_segment(self._segments),
        )
        affected_keys = materialize(
            matched_views.groupBy(*SKETCH_KEY).agg(
                count_distinct("user_id").alias("erased_users")
            )
        )

        # Filter by the retained members rather than this erasure list, to also exclude previously erased users.
        retained_views = _null_safe_join(
            views, affected_keys, ["day", "asset_id"]
        ).join(retained_members.filter(is_all_users), "user_id", "left_semi")
        days = [
            str(row.day) for row in affected_keys.select("day").distinct().collect()
        ]
        unaffected = _null_safe_join(
            self.sketches.read(days), affected_keys, SKETCH_KEY, "left_anti"
        )
        sketches = unaffected.unionByName(
            _null_safe_join(self._sketch(retained_views), affected_keys, SKETCH_KEY)
        )
        self.sketches.replace(
            sketches.hint("rebalance", "day"),
            col("day"),
            keep_other_parts=True,
            drop_parts=days,
        )
        self.members.publish(staged_version)
        return affected_keys

    def earlier_copies(self) -> list[str]:
        """Return the superseded folders. They may contain erased users and should be deleted.

        A run cleans up the copies that it wrote itself, but never deletes pre-existing data.
        """
        return [*self.members.superseded_folders(), *self.sketches.superseded_folders()]

    def _sketch(self, views: DataFrame) -> DataFrame:
        return build_segment_sketches(views, self._segments, ["day", "asset_id"])


def _identified_views_with_day(views: DataFrame) -> DataFrame:
    return views.filter("user_id IS NOT NULL").withColumn(
        "day", col("received_at").cast("date")
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Perform a null-safe semi or anti join, so that null asset IDs match."""
    right_keys = right.select(struct(*join_keys).alias("_key"))
    return left.join(right_keys, struct(*join_keys) == col("_key"), how)
