"""Helpers for running NumPy code over text columns in Spark tasks, in size-bounded slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

import crowdgauge
from crowdgauge.llm.corpus import sanitized_text
from crowdgauge.sources.files import Folder
from crowdgauge.sources.scratch import create_temp_folder

SLICE_BYTES = 2**19

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 128
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(crowdgauge.__file__).parent
    archive = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.write(module_path, module_path.relative_to(package_dir.parent))
        folder = Folder(spark, create_temp_folder(spark))
        folder.create_bytes("crowdgauge-tasks.zip", archive.getvalue())
        spark.sparkContext.addPyFile(folder.uri("crowdgauge-tasks.zip"))
    _prepared_contexts.add(spark.sparkContext)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with about `max_bytes` of text each. Individual texts are never split."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(texts)])
    )


def iter_sliced_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], max_bytes)
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: pa.DataType,
    *extra_columns: Column,
) -> Column:
    """Return an Arrow UDF column that applies `func` to row slices of the text column and `extra_columns`.

    The function and any model bound to it are broadcast and stay loaded between tasks.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [
            broadcast_func.value(*[column[row_slice] for column in columns])
            for row_slice in iter_slices(columns[0])
        ]
        return pa.chunked_array(chunks, result_type).combine_chunks()

    return arrow_udf(apply, from_arrow_type(result_type))(
        sanitized_text(), *extra_columns
    )


def make_struct_array(
    struct_type: pa.StructType, *field_values: object
) -> pa.StructArray:
    """Build an Arrow struct array from one sequence of values per field."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(field_values, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))
