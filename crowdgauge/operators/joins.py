"""Lookup joins between a large, skewed DataFrame and a lookup table of any size."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from crowdgauge.functions.columns import coalesce_zero
from crowdgauge.sources.scratch import materialize

BROADCAST_SETTING = "spark.crowdgauge.maxBroadcastBytes"

# Fraction of the heap a hash table may use. BROADCAST_SETTING overrides this for broadcasts.
_HEAP_FRACTION = 1 / 16
_MAX_BROADCAST_BYTES = 2 * 2**30


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size, in bytes, of a table that can be broadcast."""
    if configured_limit := spark.conf.get(BROADCAST_SETTING, None):
        return int(configured_limit)
    result_size_limit = (
        _get_conf_bytes(spark, "spark.driver.maxResultSize", "b") // 2
        or _MAX_BROADCAST_BYTES
    )
    driver_heap_limit = int(
        _get_conf_bytes(spark, "spark.driver.memory") * _HEAP_FRACTION
    )
    return min(
        _get_hash_table_limit(spark),
        driver_heap_limit,
        result_size_limit,
        _MAX_BROADCAST_BYTES,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a large shuffle: the maximum of the shuffle settings and default parallelism."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    return max(
        spark.sparkContext.defaultParallelism,
        *[int(spark.conf.get(key) or 0) for key in conf_keys],
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row when broadcast, in bytes."""
    return sum(
        (_estimate_value_bytes(col(field.name), field.dataType) for field in df.schema),
        lit(32),
    )


def measure_table_bytes(df: DataFrame) -> int:
    return df.agg(coalesce_zero(F.sum(estimate_row_bytes(df)))).first()[0]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    table_bytes: int | None = None,
    how: str = "left",
) -> DataFrame:
    """Run a left, inner, semi or anti join against a stored lookup table, measuring its size if not given.

    A lookup table within the broadcast limit is broadcast. A larger one uses a shuffle hash join, and
    adaptive query execution (AQE) splits skewed partitions. In both cases `df` is scanned once. A sort-merge
    join is used only if a partition of the lookup table would not fit in memory.
    Falls back to a salted join when AQE skew join handling is disabled.
    """
    spark = df.sparkSession
    table_bytes = measure_table_bytes(lookup_df) if table_bytes is None else table_bytes
    if table_bytes <= get_broadcast_limit(spark):
        return df.join(broadcast(lookup_df), list(on), how)
    if any(
        spark.conf.get(f"spark.sql.adaptive.{name}").lower() != "true"
        for name in ("enabled", "skewJoin.enabled")
    ):
        return salted_join(df, lookup_df, on, how)
    fits_in_memory = table_bytes / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ) <= _get_hash_table_limit(spark)
    return df.join(
        lookup_df.hint("shuffle_hash" if fits_in_memory else "merge"), list(on), how
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts each hot key of `df` across several partitions.

    A key is hot if it has more rows than an average partition, so there are fewer hot keys than
    partitions, and only their rows in `lookup_df` are replicated. The salt is derived from the input
    partition ID, which also distributes identical rows.
    """
    on = list(on)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_counts = materialize(df.groupBy(*on).agg(count("*").alias("_rows")))
    row_fraction = col("_rows") / key_counts.agg(F.sum("_rows")).scalar()
    hot_keys = key_counts.select(
        struct(*on).alias("_key"), ceil(row_fraction * num_partitions).alias("_copies")
    ).filter("_copies > 1")

    def with_replication_factor(side_df: DataFrame) -> DataFrame:
        keyed_df = side_df.withColumn("_key", struct(*on)).join(
            broadcast(hot_keys), "_key", "left"
        )
        return keyed_df.drop("_key").fillna(1, "_copies")

    salted_df = with_replication_factor(df).withColumn(
        "_salt", spark_partition_id() % col("_copies")
    )
    replicated_df = with_replication_factor(lookup_df).withColumn(
        "_salt", explode(expr("sequence(0L, _copies - 1)"))
    )
    return (
        salted_df.drop("_copies")
        .join(replicated_df.drop("_copies").hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _get_hash_table_limit(spark: SparkSession) -> int:
    is_local = spark.sparkContext.master.split("[")[0] == "local"
    return int(
        _get_conf_bytes(
            spark, "spark.driver.memory" if is_local else "spark.executor.memory"
        )
        * _HEAP_FRACTION
    )


def _get_conf_bytes(spark: SparkSession, key: str, default_unit: str = "m") -> int:
    """Parse a memory setting such as "8g" into bytes. Spark defaults to 1 GB for each setting read here."""
    number, unit = re.match(
        r"\s*(\d+)([bkmgtp]?)", spark.conf.get(key, "1g").lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or default_unit)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        return coalesce_zero(octet_length(value)) + 16
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(16),
        )
    if isinstance(data_type, ArrayType):
        overhead = lit(16).cast("bigint")
        return coalesce_zero(
            aggregate(
                value,
                overhead,
                lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
            )
        )
    return lit(16)
