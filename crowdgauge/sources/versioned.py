"""Versioned, copy-on-write tables for job output.

Each write goes to a new subfolder, and a numbered manifest in `_versions` then lists the subfolders
that make up the table. Readers always see a complete snapshot, an interrupted job leaves the table
unchanged, and jobs reading an earlier version can continue to do so.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from crowdgauge.sources.files import Folder

_DEFAULT_PARTITION = "whole"


@dataclass(frozen=True)
class Version:
    """A table snapshot. `parts` maps partitions to subfolders, and `notes` holds writer metadata."""

    number: int
    file_format: str
    schema: dict[str, Any]
    parts: dict[str, str]
    notes: dict[str, Any]

    def writes(self) -> set[str]:
        """Return the top-level subfolders, one per write, that contain this version's partitions."""
        return {partition_dir.split("/")[0] for partition_dir in self.parts.values()}


class VersionedTable:
    """A versioned table of Parquet or text files that supports one writer at a time.

    A table can be partitioned, for example by day, and its partitions replaced independently. `part` is
    the partition expression, whose values must be dates, numbers or path-safe strings.

    To limit storage use in long-running streams, a writer retains only the last `keep` versions
    that it published. Data from earlier runs is never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 100) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._versions = Folder(spark, self._folder / "_versions")
        self._keep = keep
        self._published: deque[Version] = deque()
        self._written: set[str] = set()

    @property
    def path(self) -> str:
        return self._folder.path

    def current(self) -> Version | None:
        """Return the latest published version, or None if nothing has been published."""
        if self._published and not self._versions.exists(
            _version_file_name(self._published[-1].number + 1)
        ):
            return self._published[-1]
        version_numbers = self.numbers()
        return self.version(version_numbers[-1]) if version_numbers else None

    def version(self, version_number: int | None = None) -> Version:
        """Return a published version, by default the current one. Raise FileNotFoundError if it is missing."""
        if version_number is None and (current := self.current()):
            return current
        if version_number is None or not self._versions.exists(
            _version_file_name(version_number)
        ):
            requested = (
                "table" if version_number is None else f"version {version_number}"
            )
            raise FileNotFoundError(f"No {requested} has been published at {self.path}")
        return Version(
            **json.loads(self._versions.read_text(_version_file_name(version_number)))
        )

    def numbers(self) -> list[int]:
        """List the numbers of all retained published versions, oldest first."""
        return [int(name.removesuffix(".json")) for name in self._versions.names()]

    def notes(self) -> dict[str, Any]:
        version = self.current()
        return version.notes if version else {}

    def folders(
        self, partitions: Iterable[str] | None = None, version: Version | None = None
    ) -> list[str]:
        """Return the paths of all or selected partitions, for tools that read the files directly."""
        version = version or self.version()
        partition_names = version.parts if partitions is None else partitions
        return [
            self._folder / version.parts[name]
            for name in partition_names
            if name in version.parts
        ]

    def superseded_folders(self) -> list[str]:
        """List data folders from older versions or aborted writes that the current version does not reference."""
        version, candidate_dirs = self.version(), []
        for write_dir in self._folder.names():
            if write_dir not in version.writes():
                candidate_dirs.append(write_dir)
            elif _DEFAULT_PARTITION not in version.parts:
                candidate_dirs += [
                    f"{write_dir}/{partition_dir}"
                    for partition_dir in self._folder.names(write_dir)
                ]
        return [
            self._folder / name
            for name in sorted(set(candidate_dirs) - set(version.parts.values()))
        ]

    def read(
        self, partitions: Iterable[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read all or selected partitions of a version, by default the current one."""
        version = version or self.version()
        reader = self.spark.read.format(version.file_format).schema(
            StructType.fromJson(version.schema)
        )
        write_dirs = version.writes()
        if partitions is None and len(write_dirs) == 1 < len(version.parts) == len(
            self._folder.names(*write_dirs)
        ):
            # All partitions come from one write, so a single recursive listing is faster.
            return reader.option("recursiveFileLookup", True).load(
                self._folder / write_dirs.pop()
            )
        return reader.load(self.folders(partitions, version))

    def stage(
        self,
        df: DataFrame,
        part: Column | None = None,
        *,
        keep_other_parts: bool = False,
        drop_parts: Iterable[str] = (),
        file_format: str = "parquet",
        notes: Mapping[str, Any] | None = None,
        save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.save,
    ) -> Version:
        """Write the next version without publishing it, so it can be validated first.

        With `keep_other_parts`, existing partitions absent from `df` are retained unless listed in `drop_parts`.
        """
        previous = self.current()
        version_number = previous.number + 1 if previous else 0
        write_dir = f"v{version_number}-{uuid4().hex[:12]}"
        if part is None:
            save(df.write.format(file_format), self._folder / write_dir)
            partitions = {_DEFAULT_PARTITION: write_dir}
        else:
            save(
                df.withColumn("part", part)
                .write.partitionBy("part")
                .format(file_format),
                self._folder / write_dir,
            )
            partitions = {
                name.removeprefix("part="): f"{write_dir}/{name}"
                for name in self._folder.names(write_dir)
            }
        self._written.add(write_dir)
        if keep_other_parts and previous:
            partitions = {
                name: previous.parts[name]
                for name in sorted(previous.parts.keys() - drop_parts)
            } | partitions
        return Version(
            version_number,
            file_format,
            df.drop("part").schema.jsonValue(),
            partitions,
            dict(notes or {}),
        )

    def publish(self, version: Version) -> None:
        """Commit a staged version. Fails if another writer has published since it was staged."""
        self._versions.create_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )
        self._published.append(version)
        if len(self._published) > self._keep:
            self._retire(self._published.popleft(), successor=self._published[0])

    def replace(
        self, df: DataFrame, part: Column | None = None, **options: Any
    ) -> DataFrame:
        """Stage and publish `df`, then return the reloaded table. `options` are forwarded to `stage`."""
        version = self.stage(df, part, **options)
        self.publish(version)
        return self.read(version=version)

    def _retire(self, version: Version, successor: Version) -> None:
        self._versions.remove(_version_file_name(version.number))
        live_write_dirs = successor.writes()
        for partition_dir in set(version.parts.values()) - set(
            successor.parts.values()
        ):
            write_dir = partition_dir.split("/")[0]
            if write_dir in self._written:
                self._folder.remove(
                    partition_dir if write_dir in live_write_dirs else write_dir
                )
                if write_dir not in live_write_dirs:
                    self._written.discard(write_dir)


def _version_file_name(version_number: int) -> str:
    return f"{version_number:012d}.json"


def overwrite_table(
    df: DataFrame, path: str, part: Column | None = None, **options: Any
) -> DataFrame:
    """Replace the table at `path` with `df` and return the reloaded table."""
    return VersionedTable(df.sparkSession, path).replace(df, part, **options)


def load(
    spark: SparkSession, path: str, partitions: Iterable[str] | None = None
) -> DataFrame:
    """Read the current version of a table. Raise FileNotFoundError if nothing has been published."""
    return VersionedTable(spark, path).read(partitions)
