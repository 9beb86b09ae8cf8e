"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass adds each row's digest to a counting Bloom filter, and the second probes it. A row with any
counter equal to one is unique and skips the aggregation; only the remaining candidates are grouped.
Building the filter shuffles only counter positions: four bytes per row, packed into arrays.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    sort_array,
    translate,
    try_sum,
    unhex,
    when,
    xxhash64,
)

from crowdgauge.functions.columns import evaluate_once
from crowdgauge.functions.segments import holds
from crowdgauge.llm.corpus import (
    alias_columns,
    row_key,
    sanitized_text,
    anti_join_documents,
)
from crowdgauge.operators.joins import (
    get_broadcast_limit,
    lookup_join,
    measure_table_bytes,
    get_shuffle_partitions,
)
from crowdgauge.operators.report import all_of
from crowdgauge.sources.scratch import materialize

# A block has one 64-bit word per hash. Each word packs 4-bit counters, leaving the top four bits unused.
_NUM_HASHES = 4
_COUNTERS_PER_WORD = 15
_MAX_COUNT = 0xF
_HIGH_BITS = 0x0EEE_EEEE_EEEE_EEEE

# A position (the `place` column) encodes a block and one counter per word. Positions within a shard fit in 31 bits.
_POSITIONS_PER_BLOCK = _COUNTERS_PER_WORD**_NUM_HASHES
_MAX_SHARD_BLOCKS = 2**31 // _POSITIONS_PER_BLOCK


def exact_duplicates(docs: DataFrame, rows_per_block: int = 4) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `docs`.

    Texts are compared ignoring ASCII case, and null is treated as empty. Each group of duplicates keeps
    its largest `doc_id`. Null ids rank lowest, and all rows tied for the largest id are kept. `group_size`
    counts all rows, including repeated ones. Other input columns are ignored.

    `rows_per_block` sizes the filter and never affects the result. At 4, about 1% of unique rows are false
    positives and get shuffled unnecessarily.
    """
    return _resolve_duplicates(docs, rows_per_block).drop("text_tag")


def drop_exact_duplicates(docs: DataFrame, rows_per_block: int = 4) -> DataFrame:
    """Deduplicate `docs` using the `exact_duplicates` rules, preserving all columns and any rows with a null id."""
    duplicates = materialize(
        _resolve_duplicates(docs, rows_per_block)
        .filter("NOT kept")
        .select(*row_key(), "kept")
        .distinct()
    )
    return anti_join_documents(docs, duplicates, row_key())


def _resolve_duplicates(docs: DataFrame, rows_per_block: int) -> DataFrame:
    digests = materialize(
        docs.select(*alias_columns(row_key()), _text_digest().alias("digest"))
    )
    flagged = _flag_duplicate_candidates(digests, rows_per_block)
    candidates = flagged.filter("suspect")
    unique = flagged.filter("NOT suspect")
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("largest_id"), count("*").alias("copies")
    )
    joined = lookup_join(
        candidates, materialize(groups.filter("copies > 1")), ["digest"]
    )
    keep_id = coalesce("largest_id", "doc_id")
    return joined.unionByName(unique, allowMissingColumns=True).select(
        *row_key(),
        keep_id.alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _text_digest() -> Column:
    """Return the SHA-256 of the text with A-Z lowercased, using `lower` as a fast path for pure ASCII."""
    text = sanitized_text()
    is_ascii = octet_length(text) == length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return unhex(sha2(lowercased, 256))


def _flag_duplicate_candidates(digests: DataFrame, rows_per_block: int) -> DataFrame:
    """Add a `suspect` flag that is true for every duplicated digest, without shuffling the input rows.

    Each digest maps to a block and one counter per word, so the filter can be built with plain sums. Only
    blocks that could match a row are retained. If they still exceed the broadcast limit, trailing blocks are
    dropped and all their rows become candidates. This increases the shuffle but causes no false negatives.
    """
    num_blocks = digests.count() // rows_per_block + 1
    word_cols = [f"word_{i}" for i in range(_NUM_HASHES)]
    counter_exprs = [
        f"int(place div {_COUNTERS_PER_WORD**i} % {_COUNTERS_PER_WORD})"
        for i in range(_NUM_HASHES)
    ]
    increments = [expr(f"shiftleft(1L, 4 * {counter})") for counter in counter_exprs]
    block = expr(f"place div {_POSITIONS_PER_BLOCK}").alias("block")
    positions = digests.withColumn(
        "place", pmod(xxhash64("digest"), lit(num_blocks * _POSITIONS_PER_BLOCK))
    )

    # If a block has enough rows to overflow a counter, treat every incremented counter as a possible duplicate.
    may_overflow = count("*") > _MAX_COUNT
    duplicate_masks = [
        when(may_overflow, bit_or(inc) * 2).otherwise(
            try_sum(inc).bitwiseAND(_HIGH_BITS)
        )
        for inc in increments
    ]
    block_masks = (
        _partition_positions_by_shard(positions, num_blocks)
        .groupBy("shard", block)
        .agg(*duplicate_masks)
        .drop("shard")
        .toDF("block", *word_cols)
    )
    bloom_filter = materialize(
        block_masks.filter(all_of(col(word) != 0 for word in word_cols))
    )

    block_cutoff = num_blocks
    broadcast_limit = get_broadcast_limit(digests.sparkSession)
    while (filter_bytes := measure_table_bytes(bloom_filter)) > broadcast_limit:
        block_cutoff = int(0.9 * block_cutoff * broadcast_limit / filter_bytes)
        bloom_filter = bloom_filter.filter(col("block") < block_cutoff)
    matches_filter = all_of(
        col(word).bitwiseAND(inc * _MAX_COUNT) != 0
        for word, inc in zip(word_cols, increments)
    )
    is_candidate = holds(matches_filter) | (col("block") >= block_cutoff)
    probed = positions.select("*", block).join(broadcast(bloom_filter), "block", "left")
    return probed.select(*digests.columns, is_candidate.alias("suspect"))


def _partition_positions_by_shard(positions: DataFrame, blocks: int) -> DataFrame:
    """Repartition the `place` values by filter `shard`, shuffling one array per task and shard.

    Each task emits a position at most twice, so large duplicate groups do not skew a shard.
    """
    shard_size = (
        min(
            blocks // get_shuffle_partitions(positions.sparkSession) + 1,
            _MAX_SHARD_BLOCKS,
        )
        * _POSITIONS_PER_BLOCK
    )
    return (
        positions.selectExpr(
            "spark_partition_id() AS task",
            f"place div {shard_size} AS shard",
            f"int(place % {shard_size}) AS entry",
        )
        .groupBy("task", "shard")
        .agg(collect_list("entry").alias("entries"))
        .select("shard", evaluate_once(entries=sort_array("entries")))
        .selectExpr(
            "shard",
            "filter(entries, (entry, i) -> NOT entry <=> get(entries, i - 2)) AS entries",
        )
        .repartition("shard")
        .select("shard", explode_outer("entries").alias("entry"))
        .selectExpr("shard", f"shard * {shard_size} + entry AS place")
    )
