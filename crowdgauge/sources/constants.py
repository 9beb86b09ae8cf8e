"""Small DataFrames built from in-memory Python values, such as a job's segment names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from the rows via Arrow. A plain list would make Spark start Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows, strict=True)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], names=struct.names), struct
    )
