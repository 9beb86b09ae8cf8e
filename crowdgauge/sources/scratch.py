"""Temporary storage for intermediate results, using the cluster's shared checkpoint folder or the cache."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.sources.files import Folder


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crowdgauge-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, defaulting to a unique path under the shared root."""
    folder = str(output) if output else f"{get_shared_root(spark)}/output-{uuid4().hex}"
    logging.getLogger(__name__).info("Job output goes to %s", folder)
    return folder


def create_temp_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate results that is deleted when the application exits."""
    root = Folder(spark, get_shared_root(spark))
    name = f"working-{uuid4().hex}"
    root.make(name)
    root.remove_on_exit(name)
    return root / name


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to temporary Parquet files that last until the application exits.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    path = f"{create_temp_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
