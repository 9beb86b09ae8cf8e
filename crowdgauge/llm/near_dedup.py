"""Near-duplicate detection using BagMinHash signatures, LSH banding and exact weighted Jaccard verification.

1. Documents with identical shingle bags are linked directly, and only one representative is processed further.
2. Documents whose signatures match in a band share an LSH bucket. Buckets with the same minimum doc_id (the
   `centre`) are merged into one candidate group, so duplicates are compared once instead of once per band.
3. Each candidate group is verified in a single task, which returns a spanning forest rather than all pairs.
4. An oversized group is split into cells of bounded size, with the centre replicated to each. This connects a
   large set of duplicates in linear time. Members that are still in different clusters and share enough shingles
   with other clusters to reach the threshold are then compared with the rest of the group, cell by cell.
5. The duplicate clusters are the connected components of all edges.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from crowdgauge.functions.columns import coalesce_zero
from crowdgauge.llm.bag_minhash import ShingleBags, compute_signatures
from crowdgauge.llm.corpus import (
    sanitized_text,
    with_lookup_columns,
    anti_join_documents,
)
from crowdgauge.llm.shards import (
    INDEXED,
    SETTLED,
    Batches,
    map_reduce_shards,
    pack_entries,
    unpack_entries,
)
from crowdgauge.llm.tasks import prepare_workers, iter_sliced_batches
from crowdgauge.llm.words import counts_to_offsets, find_runs, mix64
from crowdgauge.operators.components import connected_components
from crowdgauge.operators.joins import lookup_join, get_shuffle_partitions
from crowdgauge.sources.scratch import materialize

# Fixed overhead added to a document's shingle count to get its cost. Also bounds the number of members per cell.
_MEMBER_COST = 1000
_MATRIX_ENTRIES = 2**22

_SHINGLE_ENTRY = np.dtype(
    [("key", "<u8"), ("root", "<i8"), ("doc_id", "<i8"), ("weight", "<i4")]
)
_SHINGLES_PER_SHARD = 2**20
_COMMON_SHINGLE_THRESHOLD = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s is missed with probability (1 - s^rows)^bands: by default 3 in a million at
    the threshold, and far less above it. `cell_shingles` bounds the memory used to compare one cell.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    cell_shingles: int = 200_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows, self.cell_shingles) < 1
        ):
            raise ValueError(
                f"The threshold must lie in (0, 1] and all sizes be positive, got {self}"
            )


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id`, the smallest id among a document's direct and indirect near duplicates, and `kept`.

    Similarity is the weighted Jaccard index of the multisets of shingles, which are runs of lower-cased words
    between white space. A text with fewer words than a shingle is similar only to the same words, so null,
    empty and blank texts form one class. A document is kept if it is the smallest of its class.

    A row without an id takes no part: it has no class and is kept. Rows that share an id share a class.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        return {"class_id": coalesce(match["root"], "doc_id"), "kept": match.isNull()}

    return with_lookup_columns(
        docs,
        _find_duplicate_clusters(docs, similarity),
        {"doc_id": col("doc_id")},
        build_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` marks as kept, without adding columns."""
    return anti_join_documents(
        docs, _find_duplicate_clusters(docs, similarity), {"doc_id": col("doc_id")}
    )


def _find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each duplicate `doc_id` to its `root`, the minimum id in its cluster. Roots themselves are omitted."""
    prepare_workers(docs.sparkSession)
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    sketches = materialize(_sketch(texts, similarity))
    bag_groups = sketches.groupBy("bag").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    sketches = lookup_join(
        sketches,
        materialize(bag_groups.filter("first_id < last_id").drop("last_id")),
        ["bag"],
    )
    is_duplicate = coalesce(col("doc_id") > col("first_id"), lit(False))

    members = materialize(_build_candidate_groups(sketches.filter(~is_duplicate)))
    cell_counts = members.groupBy("centre").agg(
        _num_cells(F.sum("cost"), F.count("*") - 1, similarity).alias("cells")
    )
    oversized_groups = materialize(cell_counts.filter("cells > 1"))
    edges = sketches.filter(is_duplicate).select("doc_id", "first_id")
    edges = edges.union(
        _link_within_cells(_assign_cells(members, oversized_groups), texts, similarity)
    )
    roots = connected_components(edges).toDF("doc_id", "root")
    if oversized_groups.isEmpty():
        return roots

    unresolved = _find_unresolved_members(
        lookup_join(members, oversized_groups, ["centre"], how="left_semi"),
        roots,
        texts,
        similarity,
    )
    if unresolved.isEmpty():
        return roots
    edges = _link_within_cells(
        _pair_up_blocks(unresolved, similarity), texts, similarity
    )
    return connected_components(roots.union(edges)).toDF("doc_id", "root")


def _sketch(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's 128-bit shingle bag digest (`bag`), bag `size` and LSH bucket per band."""
    num_hashes = similarity.bands * similarity.rows

    def sketch_batches(batches: Batches) -> Batches:
        for batch in iter_sliced_batches(batches):
            bags = ShingleBags.of(batch["text"], similarity.shingle_words)
            hashes = mix64(
                compute_signatures(bags, num_hashes).view(np.uint64)
                ^ mix64(np.arange(num_hashes))
            )
            buckets = hashes.reshape(-1, similarity.rows).sum(axis=1).view(np.int64)
            digests = np.column_stack((bags.digests(), hashes.sum(axis=1)))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "bag": pa.array(map(bytes, digests), pa.binary()),
                    "size": bags.sizes,
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(len(batch) + 1) * similarity.bands, buckets
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id bigint, bag binary, size bigint, buckets array<bigint>"
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return (`centre`, `doc_id`, `cost`) rows. Documents that share an LSH bucket also share a centre."""
    entries = sketches.select("doc_id", "size", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.max("doc_id").alias("last_id")
    )
    shared_buckets = materialize(buckets.filter("centre < last_id").drop("last_id"))
    members = lookup_join(entries, shared_buckets, ["bucket"], how="inner")
    return members.select(
        "centre", "doc_id", (col("size") + _MEMBER_COST).alias("cost")
    ).distinct()


def _num_cells(cost: Column, members: Column, similarity: SimilarityConfig) -> Column:
    """Return the cell count, capped at `members`: texts are never split, so extra cells would have no pairs."""
    return least(ceil(cost / similarity.cell_shingles), members)


def _assign_cells(members: DataFrame, oversized_groups: DataFrame) -> DataFrame:
    """Hash each member to one `cell` of its candidate group, and replicate the centre to every cell."""
    with_cell_counts = lookup_join(members, oversized_groups, ["centre"]).fillna(
        1, "cells"
    )
    cell_indices = expr(
        "if(doc_id = centre, sequence(0L, cells - 1), array(pmod(xxhash64(centre, doc_id), cells)))"
    )
    return with_cell_counts.withColumn("number", explode(cell_indices)).withColumn(
        "cell", xxhash64("centre", "number")
    )


def _find_unresolved_members(
    candidates: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return members of oversized groups that may still match a member of another cluster, with their `root`.

    A match requires the fraction of a document's shingles found outside its cluster to reach the threshold. This
    prunes groups of any size that only share boilerplate, without any pairwise comparisons.
    """

    def filter_multi_cluster_groups(members: DataFrame) -> DataFrame:
        groups = members.groupBy("centre").agg(
            (F.min("root") < F.max("root")).alias("mixed")
        )
        return lookup_join(
            members, materialize(groups.filter("mixed")), ["centre"], how="left_semi"
        )

    clustered = materialize(
        lookup_join(candidates, roots, ["doc_id"]).withColumn(
            "root", coalesce("root", "doc_id")
        )
    )
    members = filter_multi_cluster_groups(clustered)
    distinct_docs = materialize(members.select("doc_id", "root", "cost").distinct())
    num_shingles = distinct_docs.agg(
        coalesce_zero(F.sum(col("cost") - _MEMBER_COST))
    ).first()[0]
    shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        num_shingles // _SHINGLES_PER_SHARD,
    )
    map_fn = partial(
        _emit_shingles, shingle_words=similarity.shingle_words, shards=shards
    )
    clustered_texts = lookup_join(
        texts, distinct_docs.drop("cost"), ["doc_id"], how="inner"
    )
    shard_counts = map_reduce_shards(
        clustered_texts,
        map_fn,
        _count_shared_shingles,
        shards,
        "doc_id bigint, shared bigint",
    )
    overlaps = materialize(
        shard_counts.groupBy("doc_id").agg(F.sum("shared").alias("shared"))
    )
    may_match = col("shared") / (col("cost") - _MEMBER_COST) >= similarity.threshold
    return filter_multi_cluster_groups(
        materialize(
            lookup_join(members, overlaps, ["doc_id"], how="inner").filter(may_match)
        )
    )


def _emit_shingles(batches: Batches, shingle_words: int, shards: int) -> Batches:
    """Emit each shingle with its document and cluster. Shingles common within a slice are counted as shared map-side.

    For those, only the minimum and maximum cluster are emitted, with zero weight, so other slices can match them.
    """
    for batch in iter_sliced_batches(batches):
        bags = ShingleBags.of(batch["text"], shingle_words)
        id_columns = [
            np.repeat(batch[name].to_numpy(), bags.sizes) for name in ("root", "doc_id")
        ]
        entries = np.rec.fromarrays(
            [bags.occurrences(), *id_columns, np.ones(bags.sizes.sum())], _SHINGLE_ENTRY
        )
        entries = entries.take(np.lexsort((entries.root, entries.key)))
        first_idx, run_lengths = find_runs(entries.key)
        last_idx = first_idx + run_lengths - 1
        is_common = (entries.root[first_idx] < entries.root[last_idx]) | (
            run_lengths >= _COMMON_SHINGLE_THRESHOLD
        )
        common_mask = np.repeat(is_common, run_lengths)
        markers = entries.take(np.append(first_idx[is_common], last_idx[is_common]))
        markers.weight = 0
        indexed = np.concatenate((entries.compress(~common_mask), markers))
        yield pack_entries(INDEXED, indexed, indexed["key"] % shards)
        doc_ids, counts = np.unique(entries.doc_id[common_mask], return_counts=True)
        totals = np.zeros(len(doc_ids), _SHINGLE_ENTRY)
        totals["doc_id"], totals["weight"] = doc_ids, counts
        yield pack_entries(SETTLED, totals, mix64(doc_ids) % shards)


def _count_shared_shingles(batches: Batches) -> Batches:
    """Count each document's shingles in one shard that also occur in another cluster."""
    indexed, shared = [], []
    for role, entries in unpack_entries(batches, _SHINGLE_ENTRY):
        (shared if role == SETTLED else indexed).append(entries)
    if indexed:
        entries = pa.Table.from_batches(indexed)
        root_ranges = entries.group_by("key", use_threads=False).aggregate(
            [("root", "min"), ("root", "max")]
        )
        cross_cluster_keys = root_ranges["key"].filter(
            pc.less(root_ranges["root_min"], root_ranges["root_max"])
        )
        shared += entries.filter(
            pc.is_in(entries["key"], cross_cluster_keys)
        ).to_batches()
    if shared:
        counts = (
            pa.Table.from_batches(shared)
            .group_by("doc_id", use_threads=False)
            .aggregate([("weight", "sum")])
        )
        yield from counts.rename_columns({"weight_sum": "shared"}).to_batches()


def _pair_up_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Split each group into blocks and create a `cell` per block pair, except pairs within its largest cluster."""
    clusters = members.groupBy("centre", "root").agg(
        F.sum("cost").alias("cost"), F.count("*").alias("members")
    )
    largest = F.max(struct("cost", "root", "members"))
    other_totals = [F.sum(name) - largest[name] for name in ("cost", "members")]
    block_counts = clusters.groupBy("centre").agg(
        largest["root"].alias("largest"),
        _num_cells(largest["cost"], largest["members"], similarity).alias(
            "settled_blocks"
        ),
        _num_cells(*other_totals, similarity).alias("open_blocks"),
    )
    in_largest_cluster = col("root") == col("largest")
    doc_hash = xxhash64("doc_id")
    largest_cluster_block = col("open_blocks") + pmod(doc_hash, "settled_blocks")
    block = when(in_largest_cluster, largest_cluster_block).otherwise(
        pmod(doc_hash, "open_blocks")
    )
    num_partners = col("open_blocks") + when(in_largest_cluster, 0).otherwise(
        col("settled_blocks")
    )
    return (
        lookup_join(members, materialize(block_counts), ["centre"], how="inner")
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumn(
            "cell",
            xxhash64("centre", least(block, "partner"), greatest(block, "partner")),
        )
    )


def _link_within_cells(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute exact similarities per cell. Return at most one edge per member, to its component's minimum id."""
    doc_cells = materialize(
        cells.groupBy("doc_id").agg(
            collect_set("cell").alias("cells"), F.sum("cost").alias("cost")
        )
    )
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    num_bundles = max(
        num_partitions,
        doc_cells.agg(coalesce_zero(F.sum("cost"))).first()[0]
        // similarity.cell_shingles,
    )

    def find_edges(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by([("cell", "ascending"), ("doc_id", "ascending")])
        doc_ids = bundle["doc_id"].to_numpy()
        bag_batches = (
            ShingleBags.of(batch["text"], similarity.shingle_words)
            for batch in iter_sliced_batches(bundle.to_batches())
        )
        occurrences, sizes = map(
            np.concatenate,
            zip(*[(bags.occurrences(), bags.sizes) for bags in bag_batches]),
        )
        offsets = counts_to_offsets(sizes)
        root_ids = doc_ids.copy()
        for start, count in zip(*find_runs(bundle["cell"].to_numpy())):
            cell = slice(start, start + count)
            overlaps = _pairwise_intersection_sizes(
                occurrences[offsets[cell.start] : offsets[cell.stop]], sizes[cell]
            )
            is_similar = (
                overlaps / (sizes[cell, None] + sizes[cell] - overlaps)
                >= similarity.threshold
            )
            root_ids[cell] = doc_ids[cell][_find_component_roots(is_similar)]
        return pa.table({"doc_id": doc_ids, "reached": root_ids}).filter(
            doc_ids != root_ids
        )

    members = lookup_join(texts, doc_cells.drop("cost"), ["doc_id"], how="inner")
    members = members.select("doc_id", "text", explode("cells").alias("cell"))
    bundled = members.withColumn("bundle", pmod("cell", lit(num_bundles)).cast("int"))
    partitioned = bundled.repartitionById(num_partitions, "bundle")
    return materialize(
        partitioned.groupBy("bundle").applyInArrow(
            find_edges, "doc_id bigint, reached bigint"
        )
    )


def _pairwise_intersection_sizes(
    occurrences: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise bag intersection sizes by multiplying the incidence matrix by its transpose, in chunks."""
    order = np.argsort(occurrences)
    doc_freqs = find_runs(occurrences[order])[1]
    rows = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = counts_to_offsets(doc_freqs)
    chunk_size = _MATRIX_ENTRIES // len(sizes) + 1
    overlaps = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(doc_freqs), chunk_size):
        chunk = doc_freqs[start : start + chunk_size]
        incidence = np.zeros((len(sizes), len(chunk)), np.float32)
        incidence[
            rows[offsets[start] : offsets[start + len(chunk)]],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's connected component. Every node must have a self-loop."""
    roots = adjacency.argmax(axis=1)
    while (
        (next_roots := np.where(adjacency, roots, len(roots)).min(axis=1)) != roots
    ).any():
        roots = next_roots[next_roots]
    return roots
