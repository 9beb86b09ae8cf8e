"""A Parquet test warehouse readable by both Spark and DuckDB, with helpers for comparing query results."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from crowdgauge.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Maps a column's expected value and the full expected row to inclusive lower and upper bounds.
Bounds = Callable[[float, dict], tuple[float, float]]

# Low thresholds so that adaptive query execution (AQE) treats a key with a few thousand rows as skewed.
SMALL_SKEW_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


class Warehouse:
    def __init__(self, path: str | Path) -> None:
        self.path = str(path)
        self._connection = duckdb.connect()
        for table_path in Path(path).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            self._connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )

    def query(self, sql: str) -> pa.Table:
        return self._connection.sql(sql).to_arrow_table()

    def rows(self, sql: str) -> list[dict]:
        return self.query(sql).to_pylist()

    def value(self, sql: str):
        return self.query(sql)[0][0].as_py()


def write_file(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(path: Path, **tables: Sequence[tuple]) -> Warehouse:
    """Write each table as a directory of two Parquet files. Omitted tables are written empty."""
    for name in SCHEMAS:
        for part in range(2):
            write_file(
                path / f"{name}.parquet" / f"{part}.parquet",
                name,
                tables.get(name, [])[part::2],
            )
    return Warehouse(path)


def delete_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch write, forcing a replay on restart."""
    commits_dir = Path(output_dir) / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_plans_scalable(result_df: DataFrame, written_plans: Sequence[str]) -> None:
    """Assert the result and write plans contain no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    matches = re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        "".join([get_query_plan(result_df), *written_plans]),
    )
    assert not matches, matches


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and rounding floats to nine decimal places."""

    def to_row_counts(table: pa.Table) -> Counter:
        rows = zip(*[column.to_pylist() for column in table.columns])
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        )

    assert (
        actual_df.columns == expected.column_names
    ), f"{actual_df.columns} is not {expected.column_names}"
    actual_rows = to_row_counts(actual_df.toArrow())
    expected_rows = to_row_counts(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected {list(actual_rows - expected_rows)[:5]}, missing {list(expected_rows - actual_rows)[:5]}"


def assert_within_bounds(
    actual_df: DataFrame,
    expected: pa.Table,
    key_columns: Sequence[str],
    bounds: Mapping[str, Bounds],
) -> None:
    """Assert that row keys match and each value equals the expected value or falls within its bounds.

    Each column uses the first matching prefix in `bounds`. Columns without one must match exactly.
    """
    assert (
        actual_df.columns == expected.column_names
    ), f"{actual_df.columns} is not {expected.column_names}"
    expected_by_key = {
        tuple(row[name] for name in key_columns): row for row in expected.to_pylist()
    }
    for row in collect_dicts(actual_df):
        expected_row = expected_by_key.pop(tuple(row[name] for name in key_columns))
        for name, value in row.items():
            bounds_fn = next(
                (
                    bounds_fn
                    for prefix, bounds_fn in bounds.items()
                    if name.startswith(prefix)
                ),
                None,
            )
            low, high = (
                bounds_fn(expected_row[name], expected_row)
                if bounds_fn
                else (None, None)
            )
            assert (
                value == expected_row[name] or bounds_fn and low <= value <= high
            ), f"{name} of {row}, truly {expected_row}"
    assert not expected_by_key, f"missing {list(expected_by_key)[:5]}"


def relative_error_bounds(
    rel_tol: float, scale_fn: Callable[[dict], int] | None = None
) -> Bounds:
    """Return bounds allowing an error of `rel_tol` times the scale, or 3 if that is larger.

    The scale is `scale_fn(row)` if given, otherwise the expected value. A zero scale requires an exact match.
    """

    def compute_bounds(expected: float, row: dict) -> tuple[float, float]:
        scale = scale_fn(row) if scale_fn else expected
        tolerance = max(3, rel_tol * scale) if scale else 0
        return max(0, expected - tolerance), expected + tolerance

    return compute_bounds


def overcount_bounds(tolerance_fn: Callable[[dict], float]) -> Bounds:
    """Return bounds that allow overcounting from false positives, but no undercounting."""
    return lambda expected, row: (expected, expected + tolerance_fn(row))


def segments_union(row: dict) -> int:
    return (
        row["approx_male_total"]
        + row["approx_age_18_34_total"]
        - row["approx_overlap_total"]
    )


def allowed_false_positives(
    num_members: int, num_non_members: int, num_bits: int = 7_298_441
) -> float:
    """Return twice the expected false positives of a five-hash Bloom filter, plus ten for random variation."""
    return (
        2 * num_non_members * (1 - math.exp(-5 * num_members / num_bits)) ** 5 + 10
        if num_members
        else 0
    )
