"""Shuffle per-word entries for a large corpus, packed into one row per input slice and shard."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crowdgauge.llm.words import counts_to_offsets, find_runs, expand_group_indices

# Entry roles, in the order a shard receives them: indexed in memory, probed against the index, or passed through.
INDEXED, PROBE, SETTLED = range(3)

Batches = Iterator[pa.RecordBatch]
Step = Callable[[Batches], Batches]


def map_reduce_shards(
    texts: DataFrame, map_fn: Step, reduce_fn: Step, shards: int, schema: str
) -> DataFrame:
    """Map texts to packed entries with `map_fn`, shuffle them by shard, and run `reduce_fn` in one task per shard.

    An entry's shard may depend on its input slice. Sorting the texts makes slicing deterministic across task
    retries, so reducers can safely read output from different attempts.
    """
    return (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(map_fn, "shard int, role int, entries binary")
        .repartitionById(shards, "shard")
        .sortWithinPartitions("role")
        .mapInArrow(reduce_fn, schema)
    )


def pack_entries(role: int, entries: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row per shard as byte planes: all first bytes, then all second bytes, and so on.

    Adjacent entries differ little except in their keys, so the other fields compress well in the shuffle.
    """
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    entry_bytes = (
        entries.take(order).view(np.uint8, np.ndarray).reshape(-1, entries.itemsize)
    )
    shards = shards[order]
    starts, sizes = find_runs(shards)
    data = np.empty(entry_bytes.size, np.uint8)
    for plane, offsets in zip(
        entry_bytes.T, _iter_byte_offsets(sizes, entries.itemsize)
    ):
        data[offsets] = plane
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(sizes) * entries.itemsize),
        pa.py_buffer(data),
    ]
    packed = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )
    roles = np.full(len(starts), role, np.int32)
    return pa.record_batch(
        {"shard": shards[starts].astype(np.int32), "role": roles, "entries": packed}
    )


def unpack_entries(
    batches: Batches, dtype: np.dtype
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Unpack rows from `pack_entries`, yielding a (role, batch) pair for each run of rows with the same role."""
    for batch in batches:
        roles = batch["role"].to_numpy()
        for start, size in zip(*find_runs(roles)):
            rows = pa.concat_arrays([batch["entries"].slice(start, size)])
            data, sizes = (
                np.frombuffer(rows.buffers()[2], np.uint8),
                pc.binary_length(rows).to_numpy(),
            )
            planes = [
                data.take(offsets)
                for offsets in _iter_byte_offsets(
                    sizes // dtype.itemsize, dtype.itemsize
                )
            ]
            entries = np.stack(planes).T.ravel().view(dtype)
            yield roles[start], pa.record_batch(
                {name: entries[name].copy() for name in dtype.names}
            )


def _iter_byte_offsets(entry_counts: np.ndarray, itemsize: int) -> Iterator[np.ndarray]:
    """Yield the buffer offsets of each byte plane, for contiguous packed rows with the given entry counts.

    Vectorized across rows, because a large corpus has so many shards that each row holds only a few entries.
    """
    row_idx, entry_idx = expand_group_indices(entry_counts)
    offsets = counts_to_offsets(entry_counts)[row_idx] * itemsize + entry_idx
    strides = entry_counts.astype(np.int64)[row_idx]
    for _ in range(itemsize):
        yield offsets
        offsets = offsets + strides
