"""Warehouse tables, stored as `<name>.parquet` files or folders under one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, received_at timestamp_ntz, "
    "msg_key string, payload string"
)

# Schemas cover only the columns that the jobs use. All timestamps are UTC.
SCHEMAS = {
    "page_views": (
        "asset_id bigint, user_id bigint, age_band string, gender string, "
        "viewed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "view_messages": MESSAGE_SCHEMA,
    "id_messages": MESSAGE_SCHEMA,
    "segment_lines": "file_name string, delivered_on date, line string",
    "user_profiles": "user_id bigint, age_band string, gender string",
    "audience_lists": "user_id bigint, list_name string, added_on date",
    "assets": "asset_id bigint, site string, site_section string",
    "segment_rules": "segment string, age_band string, gender string",
    "events": "ts timestamp_ntz, user_id bigint",
    "customer": "c_custkey bigint, c_nationkey int, c_mktsegment string",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_site_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read page views enriched with `site`, dropping those without a user ID or a site.

    Spark broadcasts the assets table when its files are small enough, and otherwise splits the
    skewed partitions caused by popular assets.
    """
    sites = (
        read_table(spark, data_dir, "assets")
        .filter("site IS NOT NULL")
        .select("asset_id", "site")
    )
    return (
        read_table(spark, data_dir, "page_views")
        .filter("user_id IS NOT NULL")
        .join(sites, "asset_id")
    )
