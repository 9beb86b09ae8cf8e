"""Helpers for reading the corpus tables and joining operator results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from crowdgauge.operators.joins import lookup_join
from crowdgauge.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) or `benchmark` (item_id, text)."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def row_key() -> dict[str, Column]:
    """Return the document join key. The hash prevents applying one text's offsets to another with the same id."""
    return {"doc_id": col("doc_id").cast("bigint"), "text_tag": F.hash("text")}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(
    docs: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the named fields of a struct as columns."""
    temp_col = temp_column_name()
    return (
        docs.withColumn(temp_col, struct_col)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def anti_join_documents(
    docs: DataFrame, excluded_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Return the documents with no match in a stored table. See `with_lookup_columns` for `join_keys`."""
    keep_col = temp_column_name()
    return (
        with_lookup_columns(
            docs, excluded_df, join_keys, lambda match: {keep_col: match.isNull()}
        )
        .filter(keep_col)
        .drop(keep_col)
    )


def with_lookup_columns(
    docs: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join the documents to a stored lookup table and add columns derived from the matching row.

    `build_columns` receives that row as a struct, which is null if there is no match. `join_keys` maps each
    key column of the table to an expression on the documents. The documents are shuffled only if the table
    is too large to broadcast.
    """
    match_col = temp_column_name()
    key_aliases = {name: temp_column_name() for name in join_keys}
    packed_df = lookup_df.select(
        *join_keys, struct(*lookup_df.drop(*join_keys).columns)
    ).toDF(*key_aliases.values(), match_col)
    keyed_df = docs.withColumns(
        {key_aliases[name]: key_expr for name, key_expr in join_keys.items()}
    )
    joined_df = lookup_join(keyed_df, packed_df, list(key_aliases.values()))
    return joined_df.withColumns(dict(build_columns(col(match_col)))).drop(
        match_col, *key_aliases.values()
    )
