"""Incremental loads and upserts into stored tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from crowdgauge.sources.bucketed import BucketedTable
from crowdgauge.sources.scratch import persisted, create_temp_folder
from crowdgauge.sources.versioned import VersionedTable


def split_by_load_date(
    changes: DataFrame, load_date_col: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a (date string, DataFrame) pair for each value of `load_date_col`, in date order.

    The changes are materialized once so that a backfill does not rescan its source for every load.
    Empty input yields a single empty load, so the target table can still be created.
    """
    staging_table = VersionedTable(
        changes.sparkSession, create_temp_folder(changes.sparkSession)
    )
    version = staging_table.stage(changes, col(load_date_col))
    for load_date in version.parts or [""]:
        yield load_date, staging_table.read([load_date], version).drop(load_date_col)


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row per key.

    `merge` maps each non-key column to the aggregate function that combines its existing and new values.
    `part` is an optional partition expression that splits the keys into small partitions. If it is set, an
    upsert rewrites only the affected partitions.
    """

    storage: VersionedTable
    keys: Sequence[str]
    merge: Mapping[str, Callable[[str], Column]]
    part: Column | None = None

    def upsert(
        self, changes: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Upsert rows with unique keys as a single new version, creating the table if it does not exist."""
        changes = changes.select(*self.keys, *self.merge)
        if self.storage.current() is None:
            self._write(changes, metadata)
        elif self.part is None:
            self._write(self._merged(self.storage.read(), changes), metadata)
        else:
            with persisted(changes):
                affected_partitions = [
                    row[0]
                    for row in changes.select(self.part.cast("string"))
                    .distinct()
                    .collect()
                ]
                self._write(
                    self._merged(self.storage.read(affected_partitions), changes),
                    metadata,
                )

    def _merged(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        merge_exprs = [
            merge_fn(name).alias(name) for name, merge_fn in self.merge.items()
        ]
        return existing.unionByName(changes).groupBy(*self.keys).agg(*merge_exprs)

    def _write(self, df: DataFrame, metadata: Mapping[str, Any] | None) -> None:
        # Repartition so that each table partition is written as a single file.
        output_df = df if self.part is None else df.repartition(self.part)
        self.storage.publish(
            self.storage.stage(
                output_df, self.part, keep_other_parts=True, notes=metadata
            )
        )


def upsert_buckets(
    table: BucketedTable, changes: DataFrame, merge: Mapping[str, Callable[..., Column]]
) -> None:
    """Upsert materialized rows with unique keys into a potentially much larger table, creating it if needed.

    `merge` maps each non-key column to a function of its existing and new values, either of which may be null.
    Only the changes are shuffled, and only the affected buckets are read and rewritten.
    """
    changes = changes.select(*table.keys, *merge)
    if table.storage.current() is None:
        table.replace_buckets(table.deal(changes))
        return
    affected_buckets = table.buckets_of(changes)
    with table.read_buckets(affected_buckets) as existing:
        incoming = table.deal(changes).withColumnsRenamed(
            {name: f"_new_{name}" for name in merge}
        )
        merge_exprs = [
            merge_fn(name, f"_new_{name}").alias(name)
            for name, merge_fn in merge.items()
        ]
        table.replace_buckets(
            existing.join(incoming, table.keys, "full").select(
                *table.keys, *merge_exprs
            ),
            affected_buckets,
        )


def replace_load_contribution(
    table: VersionedTable, changes: DataFrame, partition_col: str, start: str, end: str
) -> None:
    """Store one load's partial sums, tagged with its id in the `load` column. Readers sum across loads.

    A load covers all data that arrived from `start` to `end` inclusive, given as lexicographically sortable strings.
    It replaces any loads within that range, so a full week supersedes an earlier half week. A load contained in a
    larger stored load is skipped as already counted. A partial overlap raises `ValueError` to avoid double counting.
    """
    loads = table.notes()
    overlapping = {
        load_id: load
        for load_id, load in loads.items()
        if load["first"] <= end and start <= load["last"]
    }
    for load_id, load in overlapping.items():
        if load["first"] < start or end < load["last"]:
            if load["first"] <= start and end <= load["last"]:
                logging.getLogger(__name__).warning(
                    "%s to %s is already counted in the load %s", start, end, load_id
                )
                return
            raise ValueError(
                f"The load from {start} to {end} overlaps the stored load {load_id} in part"
            )

    load_id, partitions = f"{start} to {end}", [
        str(row[0]) for row in changes.select(partition_col).distinct().collect()
    ]
    affected_partitions = set(partitions).union(
        *[load["parts"] for load in overlapping.values()]
    )
    df = changes.withColumn("load", lit(load_id))
    if table.current():
        df = df.unionByName(
            table.read(affected_partitions).filter(~col("load").isin(list(overlapping)))
        )
    metadata = {
        other_id: loads[other_id] for other_id in loads.keys() - overlapping
    } | {load_id: dict(first=start, last=end, parts=partitions)}
    table.replace(
        df.repartition(partition_col),
        col(partition_col),
        keep_other_parts=True,
        drop_parts=affected_partitions,
        notes=metadata,
    )
