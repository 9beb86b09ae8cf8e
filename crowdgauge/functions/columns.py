"""Small helpers shared by the other column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def evaluate_once(**columns: Column) -> Column:
    """Generator that adds the named columns, each evaluated once per row.

    The expression of a plain column is copied into every filter that mentions it, which is wasteful when
    it splits a line or probes a filter.
    """
    return inline(
        array(struct(*[column.alias(name) for name, column in columns.items()]))
    )


def coalesce_zero(count: ColumnOrName) -> Column:
    """The count, or 0 where an outer join or an empty aggregate left it null."""
    return coalesce(count, lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Aggregates: the sum of each column under its own name, 0 if it has no values."""
    return [coalesce_zero(F.sum(name)).alias(name) for name in names]


def sum_where(condition: ColumnOrName, amount: ColumnOrName) -> Column:
    """Aggregate: the sum of `amount` over the rows that meet the condition, 0 if there are none."""
    return coalesce_zero(F.sum(when(as_column(condition), as_column(amount))))
