"""Storage for segment filters, shared by the jobs that build them and the jobs that probe them."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from hashlib import md5
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from crowdgauge.sources.versioned import Version, VersionedTable

# Segment names that are safe as partition names on any file system. Other names are hashed.
_SAFE_NAME_PATTERN = "[a-z][a-z0-9_]{0,63}"


class FilterStore:
    """The `filters` table in a folder, partitioned by `segment`. Published versions are immutable."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(spark, f"{folder}/filters")

    def exists(self) -> bool:
        return self.table.current() is not None

    def stage(
        self, filters: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> Version:
        segment = col("segment")
        partition_expr = when(
            segment.rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), segment
        ).otherwise(concat(lit("md5-"), F.md5(segment)))
        return self.table.stage(filters, partition_expr, notes=notes)

    def save(
        self, filters: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Replace the current filters with a new version and return it, reloaded from storage."""
        version = self.stage(filters, notes)
        self.table.publish(version)
        return self.load(version=version)

    def load(
        self, segments: Sequence[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Load filters, reading only the requested partitions. Defaults to all segments and the current version."""
        version = version or self.table.version()
        if segments is None:
            return self.table.read(version=version)
        if missing := [
            segment
            for segment in segments
            if _get_partition_name(segment) not in version.parts
        ]:
            raise LookupError(
                f"No filter is stored for {sorted(missing)} in {self.table.path}"
            )
        return self.table.read(map(_get_partition_name, segments), version)


def _get_partition_name(segment: str) -> str:
    if re.fullmatch(_SAFE_NAME_PATTERN, segment):
        return segment
    return f"md5-{md5(segment.encode(), usedforsecurity=False).hexdigest()}"
