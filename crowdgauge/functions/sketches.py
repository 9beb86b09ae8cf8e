"""HyperLogLog sketches of users (Flajolet et al., 2007). A null sketch represents the empty set."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    least,
    lit,
    when,
)

from crowdgauge.functions.columns import ColumnOrName, as_column, coalesce_zero

# 2^12 registers: 4 KB per sketch and a standard error of 1.6%.
DEFAULT_PRECISION = 12


def sketch(
    user_col: ColumnOrName,
    where: ColumnOrName | None = None,
    precision: int = DEFAULT_PRECISION,
) -> Column:
    """Aggregate the non-null users of the rows that match `where` into a sketch."""
    filtered_user_col = (
        user_col if where is None else when(as_column(where), as_column(user_col))
    )
    return hll_sketch_agg(filtered_user_col, precision)


def estimate(users: ColumnOrName) -> Column:
    """Estimate the number of distinct users in a sketch."""
    return coalesce_zero(hll_sketch_estimate(users))


def distinct_count_upper_bound(user_col: ColumnOrName) -> Column:
    """Aggregate to a conservative upper bound on distinct users: the estimate plus six standard errors."""
    return ceil(estimate(sketch(user_col)) * 1.1)


def union(*sketches: ColumnOrName) -> Column:
    """Return the union of the sketches, which must all have the same precision."""
    return reduce(
        lambda a, b: coalesce(hll_union(a, b), a, b), map(as_column, sketches)
    )


def estimate_overlap(*sketches: ColumnOrName) -> Column:
    """Estimate the intersection size of two or more sketches by inclusion-exclusion.

    The error scales with the size of the union rather than the intersection, so the raw estimate can
    be out of range. It is clamped between 0 and the smallest individual estimate.
    """
    total = lit(0)
    for size in range(1, len(sketches) + 1):
        for subset in combinations(sketches, size):
            term = estimate(union(*subset))
            total = total + term if size % 2 else total - term
    return greatest(lit(0), least(total, *map(estimate, sketches)))
