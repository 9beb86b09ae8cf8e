"""Build media plans by greedily selecting the items with the highest incremental reach."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, islice
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_if, desc, expr, lit

from crowdgauge.functions import sketches
from crowdgauge.operators.similarity import deduplicate_memberships
from crowdgauge.sources.constants import constant_table

# Users are counted per combination of shortlisted items, giving at most 2^16 groups.
DEFAULT_SHORTLIST_SIZE = 16


class _Candidate(NamedTuple):
    item: Any
    users: int
    gain: int

    @property
    def rank(self) -> tuple:
        return -self.gain, self.item


def build_greedy_plan(
    memberships: DataFrame,
    item_col: str,
    max_steps: int,
    shortlist_size: int = DEFAULT_SHORTLIST_SIZE,
) -> DataFrame:
    """Build the exact greedy plan, with columns `step`, the item, `users`, `added_users` and `total_users`.

    Ties are broken by the smaller item, and the plan ends early when no item adds a user.

    Uses lazy greedy evaluation: an item's marginal gain never increases (Minoux, 1978). Each pass shortlists
    the items with the highest gains and selects from them while they outrank the best item outside the
    shortlist. One pass usually resolves many steps, which avoids scanning the audiences once per step.
    """
    audiences = deduplicate_memberships(memberships, item_col)
    selected: list[_Candidate] = []
    while len(selected) < max_steps:
        flagged_df = _mark_reached(
            audiences, item_col, [candidate.item for candidate in selected]
        )
        gains = flagged_df.groupBy(item_col).agg(
            F.count("*"), count_if(~col("reached")).alias("gain")
        )
        top_gains = (
            gains.filter("gain > 0")
            .orderBy(desc("gain"), item_col)
            .limit(shortlist_size + 1)
        )
        candidates = [_Candidate(*row) for row in top_gains.collect()]
        if not candidates:
            break
        shortlist = candidates[:shortlist_size]
        runners_up = candidates[shortlist_size:]
        mask_counts = _count_users_by_bitmask(
            flagged_df.filter("NOT reached"), item_col, shortlist
        )
        selected += islice(
            _pick_from_shortlist(shortlist, mask_counts, runners_up),
            max_steps - len(selected),
        )

    totals = accumulate(candidate.gain for candidate in selected)
    rows = [
        (step, *candidate, total)
        for step, (candidate, total) in enumerate(zip(selected, totals), start=1)
    ]
    item_type = audiences.schema[item_col].dataType.simpleString()
    schema = f"step int, {item_col} {item_type}, users bigint, added_users bigint, total_users bigint"
    return constant_table(memberships.sparkSession, rows, schema)


def estimate_greedy_plan(
    item_sketches: DataFrame, item_col: str, max_steps: int
) -> DataFrame:
    """Estimate the greedy plan from one `sketch` per item, returning `step`, the item and `approx_total_users`."""
    rows: list[tuple] = []
    reached_sketch = None
    for step in range(1, max_steps + 1):
        union_sketch = sketches.union("sketch", lit(reached_sketch).cast("binary"))
        best = (
            item_sketches.filter(~col(item_col).isin([row[1] for row in rows]))
            .select(item_col, union_sketch.alias("sketch"))
            .withColumn("reach", sketches.estimate("sketch"))
            .orderBy(desc("reach"), item_col)
            .first()
        )
        if best is None:
            break
        rows.append((step, best[item_col], best.reach))
        reached_sketch = best.sketch
    schema = f"step int, {item_col} {item_sketches.schema[item_col].dataType.simpleString()}, approx_total_users bigint"
    return constant_table(item_sketches.sparkSession, rows, schema)


def _mark_reached(
    audiences: DataFrame, item_col: str, selected_items: list
) -> DataFrame:
    reached_users = (
        audiences.filter(col(item_col).isin(selected_items))
        .select("user_id", lit(True).alias("reached"))
        .distinct()
    )
    return audiences.join(reached_users, "user_id", "left").fillna(False, "reached")


def _count_users_by_bitmask(
    unreached_df: DataFrame, item_col: str, shortlist: list[_Candidate]
) -> dict[int, int]:
    """Count users for each combination of shortlisted items, keyed by bitmask."""
    items = [candidate.item for candidate in shortlist]
    position = array_position(lit(items), col(item_col)) - 1
    user_masks = (
        unreached_df.filter(col(item_col).isin(items))
        .withColumn("position", position.cast("int"))
        .groupBy("user_id")
        .agg(expr("bit_or(shiftleft(1, position)) AS pattern"))
    )
    return dict(user_masks.groupBy("pattern").count().collect())


def _pick_from_shortlist(
    shortlist: list[_Candidate],
    mask_counts: dict[int, int],
    runners_up: list[_Candidate],
) -> Iterator[_Candidate]:
    """Yield greedy selections until an item outside the shortlist could rank higher. Always yields at least one."""
    while True:
        rescored = [
            candidate._replace(
                gain=sum(
                    count for mask, count in mask_counts.items() if mask >> bit & 1
                )
            )
            for bit, candidate in enumerate(shortlist)
        ]
        best = min(rescored, key=lambda candidate: candidate.rank)
        if best.gain == 0 or any(
            runner_up.rank < best.rank for runner_up in runners_up
        ):
            return
        yield best
        bit = rescored.index(best)
        mask_counts = {
            mask: count for mask, count in mask_counts.items() if not mask >> bit & 1
        }
