"""Spark session configuration for audience jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Job results do not depend on these settings; they only improve performance or readability.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Sketch aggregates fall back to sort-based aggregation above this many groups per task. A group's
    # three sketches use at most 12 KB, so this allows 100 MB per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Shuffled rows are a few numbers each, so even a small partition is enough work for a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression adds significant overhead to short batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Large enough to cache the generated code for every step of a batch, so the next batch can reuse it.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "crowdgauge",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. SQL settings from the cluster or the caller override the defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
