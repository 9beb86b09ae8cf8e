"""Versioned tables bucketed by their join keys, so they can be joined without being shuffled.

Spark only reads bucketing metadata from its catalog, so the files are registered as an external table for the
duration of each read or write. Dropping an external table leaves its files in place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from crowdgauge.operators.joins import get_shuffle_partitions
from crowdgauge.sources.files import Folder
from crowdgauge.sources.versioned import VersionedTable


class BucketedTable:
    """A versioned table with one partition per bucket. The bucket count is fixed at creation."""

    def __init__(self, storage: VersionedTable, keys: Sequence[str]) -> None:
        self.storage, self.keys = storage, list(keys)
        self._spark = storage.spark
        self._folder = Folder(storage.spark, storage.path)
        self._buckets = storage.notes().get("buckets") or get_shuffle_partitions(
            storage.spark
        )

    def buckets_of(self, df: DataFrame) -> list[str]:
        """Return the distinct bucket IDs for the keys in `df`."""
        return [str(row[0]) for row in df.select(self._bucket()).distinct().collect()]

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket keys so that each task processes one bucket."""
        return df.repartition(self._buckets, *self.keys)

    @contextmanager
    def read_buckets(self, buckets: Sequence[str]) -> Iterator[DataFrame]:
        """Yield the given buckets as a DataFrame that Spark recognizes as bucketed by the keys."""
        version = self.storage.version()
        partition_clauses = [
            f"PARTITION (part = {bucket}) LOCATION {self._location(version.parts[bucket])}"
            for bucket in buckets
            if bucket in version.parts
        ]
        with self._catalog_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({StructType.fromJson(version.schema).toDDL()}, part int) USING parquet "
                f"PARTITIONED BY (part) CLUSTERED BY ({', '.join(self.keys)}) INTO {self._buckets} BUCKETS "
                f"LOCATION {self._location('')}"
            )
            if partition_clauses:
                self._spark.sql(
                    f"ALTER TABLE {table_name} ADD {' '.join(partition_clauses)}"
                )
            yield self._spark.table(table_name).drop("part")

    def replace_buckets(self, df: DataFrame, buckets: Sequence[str] = ()) -> None:
        """Publish `df` as the new contents of the given buckets, leaving the other buckets unchanged."""

        def save_bucketed(writer: DataFrameWriter, path: str) -> None:
            with self._catalog_name() as table_name:
                writer.bucketBy(self._buckets, *self.keys).option(
                    "path", path
                ).saveAsTable(table_name)

        metadata = {"buckets": self._buckets}
        self.storage.replace(
            df,
            self._bucket(),
            keep_other_parts=True,
            drop_parts=buckets,
            notes=metadata,
            save=save_bucketed,
        )

    def _bucket(self) -> Column:
        """Return a bucket ID expression that matches Spark's bucket assignment."""
        return pmod(F.hash(*self.keys), lit(self._buckets))

    def _location(self, relative_path: str) -> str:
        escaped = (
            self._folder.qualified(relative_path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        return f"'{escaped}'"

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        table_name = f"crowdgauge_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
