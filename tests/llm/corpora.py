"""Helpers for building small test corpora. All text is synthetic, generated from random syllables."""

from __future__ import annotations

import os
from collections.abc import Sequence
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from crowdgauge.sources.constants import constant_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "12 345 !?",
    "naïve 漢字 😀 \u00a0\u2028 \x00 end",
]


def get_sample_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_sample_rows(table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{get_sample_data_dir()}/{table_name}.parquet").to_pylist()


def run_sql(query: str, documents: pa.Table) -> pa.Table:
    connection = duckdb.connect()
    connection.register("documents", documents)
    return connection.sql(query).to_arrow_table()


def words(
    random: Random, count: int, syllables: str = "ba do ki lu me no pa ri so tu ve za"
) -> list[str]:
    return [
        "".join(random.choices(syllables.split(), k=random.randint(2, 6)))
        for _ in range(count)
    ]


def generate_text(random: Random, count: int, **word_options: str) -> str:
    return " ".join(words(random, count, **word_options))


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs are sequential from 0 unless `ids` is given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return constant_table(spark, rows, "doc_id bigint, text string").repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the columns ordered by `doc_id`, as plain values for one column or as tuples for several."""
    rows = df.toArrow().sort_by("doc_id").select(columns).to_pylist()
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row.values()) for row in rows
    ]
