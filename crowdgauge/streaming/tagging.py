"""Enrich messages that carry only a user ID with segment flags, using Bloom filters or the segment files.

A tagger snapshots its lookup data before the stream starts, so later changes to the source do not affect
a running job. It adds one `in_<segment>` flag per segment to events that have a `user_key`.

A broadcast join would re-read, re-hash and re-broadcast the lookup table for every micro-batch. Instead, a table
within the broadcast limit is sent once as a broadcast variable, so each batch only pays for its own key lookups.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    get,
    isnull,
    lit,
    pandas_udf,
    pmod,
    struct,
    when,
)

from crowdgauge.functions.bloom import BLOCK_BITS, SHAPE_COLUMNS
from crowdgauge.functions.segments import Segments, holds
from crowdgauge.operators.bloom_probe import FilterBank, with_key_positions
from crowdgauge.operators.joins import (
    get_broadcast_limit,
    measure_table_bytes,
    get_shuffle_partitions,
)
from crowdgauge.operators.report import ReportSpec
from crowdgauge.sources.files import Folder
from crowdgauge.sources.filter_store import FilterStore
from crowdgauge.sources.scratch import materialize, persisted
from crowdgauge.sources.versioned import VersionedTable

_EVENT_COLUMNS = ("user_key", "user_id", "records", "rejected")


@dataclass(frozen=True)
class Tagger:
    """A `tag` function for events and an identifier for its `source`, which the job records in its settings."""

    source: str
    tag: Callable[[DataFrame], DataFrame]

    def __call__(self, events_df: DataFrame) -> DataFrame:
        return self.tag(events_df.select(*_EVENT_COLUMNS))


def build_tagged_spec(spec: ReportSpec) -> ReportSpec:
    """Return a copy of the spec with each segment predicate replaced by its `in_<segment>` flag."""
    return replace(spec, segments={name: f"in_{name}" for name in spec.segments})


def pinned_filter_tagger(
    spark: SparkSession, filters: str, names: Sequence[str], output: str
) -> AbstractContextManager[Tagger]:
    """Create a tagger pinned to the filter store version that was current when the job in `output` first started.

    Pinning ensures lifetime totals never mix two filter versions. Raises if the filters are missing.
    """
    store = FilterStore(spark, filters)
    job_dir = Folder(spark, output)
    if not job_dir.exists("filters.json"):
        store.load(names)
        job_dir.create_text(
            "filters.json", json.dumps({"version": store.table.version().number})
        )
    version = store.table.version(
        json.loads(job_dir.read_text("filters.json"))["version"]
    )
    return filter_tagger(
        store.load(names, version), names, f"filters {min(version.writes())}"
    )


@contextmanager
def filter_tagger(
    filters: DataFrame, names: Sequence[str], source: str = "filters"
) -> Iterator[Tagger]:
    """Yield a tagger backed by the named Bloom filters (false positives are possible). Raises if any is missing."""
    bank = FilterBank.of(filters, names)
    if bank.size_bytes > get_broadcast_limit(filters.sparkSession):
        with _partitioned_join(bank.blocks, "_block") as join:
            yield Tagger(
                source, lambda events_df: bank.tag(events_df, "user_key", join)
            )
    else:
        with resident_banks([bank], "user_key", lit(0)) as tag:
            yield Tagger(source, tag)


@contextmanager
def resident_banks(
    banks: Sequence[FilterBank], key: str, chosen: Column
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Broadcast the banks once. They must have the same filter names and together fit within the broadcast limit.

    Yields a function that adds the `in_<name>` flags, probing the bank at index `chosen` for each row.
    """
    spark = banks[0].blocks.sparkSession
    names = banks[0].names
    shape = get(array(*[struct(*bank.shape.columns()) for bank in banks]), chosen)
    max_hashes = max(bank.shape.num_hashes for bank in banks)

    def with_global_block_id(df: DataFrame, bank_index: Column | int) -> DataFrame:
        return df.withColumn(
            "_block", col("_block").cast("bigint") * len(banks) + bank_index
        )

    blocks = reduce(
        DataFrame.union,
        [with_global_block_id(bank.blocks, index) for index, bank in enumerate(banks)],
    ).toArrow()
    # The extra last row is an all-zero sentinel: blocks with no set bits are not stored and resolve to index -1.
    words = np.zeros((len(blocks) + 1, BLOCK_BITS // 64, len(names)), np.int64)
    for i in range(len(names)):
        column = blocks[f"_words_{i}"].combine_chunks()
        words[np.flatnonzero(column.is_valid()), :, i] = (
            column.flatten().to_numpy().reshape(-1, words.shape[1])
        )

    def probe(
        table: tuple[pd.Index, np.ndarray], block_ids: pd.Series, *bits: pd.Series
    ) -> np.ndarray:
        row_indices = table[0].get_indexer(block_ids)
        bit_positions = [bit.to_numpy(np.int64, na_value=0) for bit in bits]
        return np.logical_and.reduce(
            [
                table[1][row_indices, pos // 64] >> (pos % 64)[:, None] & 1
                for pos in bit_positions
            ]
        )

    def tag(df: DataFrame) -> DataFrame:
        with_shape_df = df.withColumns({name: shape[name] for name in SHAPE_COLUMNS})
        positions_df = with_global_block_id(
            with_key_positions(with_shape_df, key, max_hashes), chosen
        )
        return positions_df.select(
            *df.columns, flags(*positions_df.drop(*df.columns).columns)
        ).select(*df.columns, "flags.*")

    with _broadcast_lookup(
        spark, (pd.Index(blocks["_block"].to_numpy()), words), probe, names
    ) as flags:
        yield tag


@contextmanager
def lookup_tagger(
    segment_rows: DataFrame, segments: Segments, output: str | None = None
) -> Iterator[Tagger]:
    """Yield an exact tagger: a `user_key` belongs to a segment if any of its rows matches the predicate.

    If `output` is set, the membership table is persisted there, so a resumed job does not re-read `segment_rows`.
    """
    spark = segment_rows.sparkSession
    members_df = (
        segment_rows.groupBy("user_key")
        .agg(
            *[
                bool_or(holds(rule)).alias(f"in_{name}")
                for name, rule in segments.items()
            ]
        )
        .where(" OR ".join(f"in_{name}" for name in segments))
    )
    if output is None:
        members_df = materialize(members_df)
    else:
        members_table = VersionedTable(spark, f"{output}/segment_members")
        members_df = (
            members_table.read()
            if members_table.current()
            else members_table.replace(members_df)
        )
    if measure_table_bytes(members_df) > get_broadcast_limit(spark):
        with _partitioned_join(members_df, "user_key") as join:
            yield Tagger("segment files", join)
        return

    def look_up(table: pd.DataFrame, keys: pd.Series) -> np.ndarray:
        return table.reindex(keys, fill_value=False).to_numpy(bool)

    with _broadcast_lookup(
        spark,
        members_df.toArrow().to_pandas().set_index("user_key"),
        look_up,
        list(segments),
    ) as flags:
        yield Tagger(
            "segment files",
            lambda df: df.select("*", flags("user_key")).select(
                *_EVENT_COLUMNS, "flags.*"
            ),
        )


@contextmanager
def _broadcast_lookup(
    spark: SparkSession,
    table: Any,
    find: Callable[..., np.ndarray],
    names: Sequence[str],
) -> Iterator[Callable[..., Column]]:
    """Broadcast `table` and yield a function that maps key columns to a `flags` struct using `find`."""
    broadcast_table = spark.sparkContext.broadcast(table)
    columns = [f"in_{name}" for name in names]

    @pandas_udf(", ".join(f"{name} boolean" for name in columns))
    def flags(*keys: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(find(broadcast_table.value, *keys), columns=columns)

    try:
        yield lambda *keys: flags(*keys).alias("flags")
    finally:
        broadcast_table.unpersist()


@contextmanager
def _partitioned_join(
    table: DataFrame, on: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a left join against a table too large to broadcast. It is pre-partitioned, so only batches are shuffled."""
    key_type = table.schema[on].dataType

    def join(events_df: DataFrame) -> DataFrame:
        # Rejected messages have no user and their flags are unused, so salt their join key to avoid skew.
        salt_key = (-1 - pmod(F.hash("rejected"), lit(2**30))).cast(key_type)
        join_key = when(isnull("rejected"), col(on)).otherwise(salt_key)
        return (
            _preaggregate_by_key(events_df)
            .withColumn(on, join_key)
            .join(lookup_df.hint("merge"), on, "left")
        )

    with persisted(
        table.repartition(
            get_shuffle_partitions(table.sparkSession), on
        ).sortWithinPartitions(on)
    ) as lookup_df:
        yield join


def _preaggregate_by_key(events_df: DataFrame) -> DataFrame:
    """Pre-aggregate events by `user_key` within each Arrow batch, so a hot key does not skew the join.

    `groupBy` is not an option because on a stream it would aggregate across micro-batches.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["rejected"].is_valid())
            valid = batch.filter(batch["rejected"].is_null())
            indexed = pa.table(
                {
                    "key": valid["user_key"],
                    "records": valid["records"],
                    "row": np.arange(len(valid)),
                }
            )
            totals = indexed.group_by("key", use_threads=False).aggregate(
                [("row", "min"), ("records", "sum")]
            )
            first_rows = pa.Table.from_batches([valid]).take(totals["row_min"])
            col_index = first_rows.schema.get_field_index("records")
            yield from first_rows.set_column(
                col_index, first_rows.field(col_index), totals["records_sum"]
            ).to_batches()

    return events_df.mapInArrow(combine, events_df.schema)
