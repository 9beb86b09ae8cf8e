"""Temperature-based source mixing, using only DataFrame functions.

A source's weight is its token share raised to an exponent between 0 (uniform weights) and 1 (proportional
weights), then normalised. The exponent is found by bisection. The weights are applied without sampling
noise: each source's documents are hashed into blocks, which are read in a new permutation every epoch
until the source's token budget is reached.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from crowdgauge.functions.columns import evaluate_once, coalesce_zero
from crowdgauge.llm.corpus import temp_column_name, sanitized_text
from crowdgauge.operators.joins import lookup_join
from crowdgauge.sources.scratch import materialize

# A single task schedules all blocks of a source, so cap their number. Very large sources get larger blocks.
MAX_BLOCKS = 2**20

# Each pass over the source totals evaluates all possible midpoints of this many bisection steps at once.
_BISECTIONS_PER_PASS = 6
_PASSES = 5
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, repetition limit and size of a data mix.

    `entropy` is the target entropy of the weights, as a fraction of the uniform entropy. `max_epochs` limits
    how often a source is repeated and takes precedence over `entropy`. `size` is the output token count as a
    multiple of the corpus's. A corpus that already meets the target entropy keeps its proportional weights.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    size: float = 1.0

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.size <= self.max_epochs):
            raise ValueError(
                f"A mix needs 0 <= entropy <= 1 and 0 < size <= max_epochs, got {self}"
            )


def word_count() -> Column:
    """Count the whitespace-separated words in `text`, as a fallback when token counts are unavailable."""
    return regexp_count(sanitized_text(), lit(r"\S+")).cast("bigint")


def compute_source_weights(
    token_counts: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Aggregate (`source`, `tokens`) rows into per-source `tokens`, `weight`, token `budget` and `exponent`.

    Sources with no tokens are omitted. Sources are never collected to the driver, so there can be any number.
    """
    totals = materialize(
        token_counts.filter("tokens > 0")
        .groupBy("source")
        .agg(F.sum("tokens").alias("tokens"))
    )
    num_sources, total_tokens = totals.agg(
        count("*"), coalesce_zero(F.sum("tokens"))
    ).first()
    shares = totals.withColumn("share", col("tokens") / max(total_tokens, 1))
    exponent, normaliser = (
        _bisect_exponent(shares, num_sources, target) if num_sources > 1 else (1.0, 1.0)
    )
    weight = F.pow("share", exponent) / normaliser
    budget = F.round(weight * (total_tokens * target.size)).cast("bigint")
    return shares.withColumns(
        {"weight": weight, "budget": budget, "exponent": lit(exponent)}
    ).drop("share")


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_tokens: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` to the target mix, returning one row per draw with `epoch`, `position`, `weight` and `exponent`.

    `tokens` gives each document's token count and defaults to its word count. A source's sampled tokens are
    within half a document of its budget, and its documents' draw counts differ by at most one. `epoch` is the
    zero-based index of a document's draw. `position` runs from 0 to 1 through each source's budget, so when
    sorted by `position`, every contiguous range of the mix has the target weights.

    Null is treated as a separate source. Documents with no tokens (null and empty texts) are never sampled.
    Duplicate rows and rows with a null id are treated like any other document. The result is deterministic
    for a given input and seed, regardless of partitioning. The documents are shuffled once, by block.
    """
    token_count = (word_count() if tokens is None else tokens).cast("bigint")
    # Wrap the source in a struct to make the join key null-safe.
    sized_docs = docs.select(
        struct("*").alias("document"),
        struct("source").alias("source"),
        col("doc_id"),
        evaluate_once(tokens=token_count),
    )
    sized_docs = sized_docs.filter("tokens > 0").withColumn(
        "draw", xxhash64(lit(seed), "doc_id", "tokens")
    )
    doc_sizes = materialize(sized_docs.select("source", "tokens", "draw"))
    num_blocks = least(ceil(col("tokens") / block_tokens), lit(MAX_BLOCKS))
    mix_plan = (
        compute_source_weights(doc_sizes, target)
        .withColumn("blocks", num_blocks)
        .withColumnRenamed("tokens", "source_tokens")
    )
    mix_plan = materialize(mix_plan)

    def assign_blocks(df: DataFrame) -> DataFrame:
        return lookup_join(df, mix_plan, ["source"], how="inner").withColumn(
            "block", pmod("draw", "blocks")
        )

    schedule = materialize(_schedule_blocks(assign_blocks(doc_sizes), seed))
    block_window = (
        Window.partitionBy("source", "block")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    samples = (
        lookup_join(
            assign_blocks(sized_docs), schedule, ["source", "block"], how="inner"
        )
        .withColumn("middle", F.sum("tokens").over(block_window) - col("tokens") / 2)
        .select("*", inline("visits"))
        .withColumn("position", (col("tokens_before") + col("middle")) / col("budget"))
        .filter("position < 1")
    )
    metadata_col = temp_column_name()
    output_cols = ("epoch", "position", "weight", "exponent")
    sampled_docs = samples.select(
        "document.*", struct(*output_cols).alias(metadata_col)
    )
    return sampled_docs.withColumns(
        {name: col(metadata_col)[name] for name in output_cols}
    ).drop(metadata_col)


def _bisect_exponent(
    shares: DataFrame, num_sources: int, target: MixTarget
) -> tuple[float, float]:
    """Return the smallest exponent within the entropy and epoch limits, along with its normalising constant.

    Entropy and epochs both decrease as the exponent grows. If even proportional weights exceed the target
    entropy, the exponent is 1.
    """
    low, high, steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    raw_weight = F.pow("share", "exponent")
    normaliser = F.sum(raw_weight)
    entropy = log(normaliser) - F.sum(raw_weight * log(raw_weight)) / normaliser
    epochs = F.max(raw_weight / col("share")) / normaliser * target.size
    violation = greatest(
        entropy - target.entropy * math.log(num_sources), epochs - target.max_epochs
    )
    for _ in range(_PASSES):
        candidates = explode(
            lit([low + (high - low) * step / steps for step in range(steps + 1)])
        )
        results = (
            shares.withColumn("exponent", candidates)
            .groupBy("exponent")
            .agg(normaliser, violation <= _ROUNDING_TOLERANCE)
        )
        exponents, normalisers, feasible = zip(*sorted(results.collect()))
        best_idx = feasible.index(True) if any(feasible) else steps
        if best_idx == 0 or not any(feasible):
            break
        low, high = exponents[best_idx - 1], exponents[best_idx]
    # Round for reproducibility: the low bits of a floating-point sum depend on summation order.
    return exponents[best_idx], float(f"{normalisers[best_idx]:.14g}")


def _schedule_blocks(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return the `visits` of each scheduled block: the `epoch` and its source's token offset (`tokens_before`)."""
    block_totals = doc_sizes.groupBy("source", "block", "source_tokens", "budget").agg(
        F.sum("tokens").alias("tokens")
    )
    epoch_window = (
        Window.partitionBy("source", "epoch")
        .orderBy(xxhash64(lit(seed), "source", "epoch", "block"), "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        block_totals.withColumn(
            "epoch", explode(expr("sequence(0, int(budget div source_tokens))"))
        )
        .withColumn(
            "tokens_before",
            col("epoch") * col("source_tokens")
            + coalesce_zero(F.sum("tokens").over(epoch_window)),
        )
        .filter("tokens_before < budget")
        .groupBy("source", "block")
        .agg(collect_list(struct("epoch", "tokens_before")).alias("visits"))
    )
