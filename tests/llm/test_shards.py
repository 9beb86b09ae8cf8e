import numpy as np
import pyarrow as pa
import pytest

from crowdgauge.llm.shards import INDEXED, PROBE, pack_entries, unpack_entries

ENTRY_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("place", "<i4")])


@pytest.mark.parametrize("shards", [1, 7, 10**6])
@pytest.mark.parametrize("count", [0, 1, 500])
def test_entries_round_trip_and_route_to_correct_shard(shards, count):
    keys = np.random.default_rng(1).integers(0, 2**64, count, np.uint64)
    entries = np.rec.fromarrays(
        [keys, -np.arange(count), np.arange(count) % 9], ENTRY_DTYPE
    )
    packed_batch = pa.concat_batches(
        [pack_entries(role, entries, keys % shards) for role in (INDEXED, PROBE)]
    )

    def unpack_to_tuples(batch):
        return [
            (role, *entry.values())
            for role, unpacked in unpack_entries([batch], ENTRY_DTYPE)
            for entry in unpacked.to_pylist()
        ]

    assert sorted(unpack_to_tuples(packed_batch)) == sorted(
        (role, *entry) for role in (INDEXED, PROBE) for entry in entries.tolist()
    )
    for row_index, shard in enumerate(packed_batch["shard"].to_pylist()):
        assert {
            key % shards
            for _, key, *_ in unpack_to_tuples(packed_batch.slice(row_index, 1))
        } == {shard}
