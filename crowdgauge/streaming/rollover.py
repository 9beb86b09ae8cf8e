"""Count views by segment, using the Bloom filter version in effect when each view arrived."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_position,
    col,
    collect_set,
    count,
    isnull,
    lit,
    map_from_arrays,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from crowdgauge.functions.columns import sum_columns
from crowdgauge.functions.segments import DEFAULT_SEGMENTS, ALL_USERS_SEGMENT, OVERLAP
from crowdgauge.operators.bloom_probe import FilterBank, probe_matching_filter
from crowdgauge.operators.joins import get_broadcast_limit, measure_table_bytes
from crowdgauge.operators.report import all_segments_entry_time
from crowdgauge.sources.constants import constant_table
from crowdgauge.sources.filter_store import FilterStore
from crowdgauge.sources.scratch import persisted
from crowdgauge.sources.versioned import Version, VersionedTable
from crowdgauge.streaming.runner import start_stream
from crowdgauge.streaming.sinks import BatchLog, discard, is_batch_committed
from crowdgauge.streaming.tagging import resident_banks

_REJECT_SCHEMA = (
    "asset_id bigint, user_id bigint, received_at timestamp_ntz, reason string"
)


class FilterRollover:
    """Maintains one report per published filter version, with exact lifetime totals across versions.

    The job shares only the filter directory with the filter builder, and polls it for new versions in every batch.
    Each day maps to the latest version delivered on or before it, and stays pinned to that version once counted.
    The state holds the days on which each user was seen, so views may be read in any order.

    While the active versions fit within the broadcast limit, they are reloaded and broadcast only when one is added.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        filters: str,
        segments: Sequence[str] = tuple(DEFAULT_SEGMENTS),
    ) -> None:
        self._spark = spark
        self._output = output
        self._segments = list(segments)
        self._names = [ALL_USERS_SEGMENT, *segments]
        self._totals = [*self._names, OVERLAP] if len(segments) > 1 else self._names
        self._filters = FilterStore(spark, filters)
        self._versions = {}
        self._reports = VersionedTable(spark, f"{output}/reports")
        self._rejects = BatchLog(spark, f"{output}/rejected", _REJECT_SCHEMA)
        self._loaded = []
        self._tag = None
        self._resident = ExitStack()

    def start(
        self, views: DataFrame, interval: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start or resume the query. Raises `FileNotFoundError` if no published version has a delivery date."""
        if not self._published():
            raise FileNotFoundError(
                f"No filters of a delivery have been published at {self._filters.table.path}"
            )
        views = views.selectExpr(
            "try_cast(asset_id AS bigint)",
            "user_id",
            "received_at",
            "date(received_at) AS day",
        )
        # State is keyed by (user, day) to count daily views. An extra null-day key collects all of a user's days.
        history = (
            views.filter("user_id IS NOT NULL")
            .selectExpr("user_id", "day AS seen_on", "explode(array(day, NULL)) AS day")
            .groupBy("user_id", "day")
            .agg(
                count("*").alias("ever"),
                F.expr("collect_set(if(day IS NULL, seen_on, NULL)) AS days"),
            )
        )
        views_with_history = views.unionByName(history, allowMissingColumns=True)
        return start_stream(
            views_with_history,
            self._output,
            self._handle_batch,
            self._is_stored,
            interval,
        )

    def read(self) -> DataFrame:
        """Return the report for every published version, including versions with no views yet."""
        return self._with_totals().select(
            "delivered_on", "filter_version", *self._counts(), *self._total_columns()
        )

    def rejected(self) -> DataFrame:
        return self._rejects.read()

    def _counts(self) -> list[str]:
        return ["records", *[f"{name}_users" for name in self._names]]

    def _total_columns(self) -> dict[str, str]:
        """Map each running total column to the delta column it accumulates."""
        return {f"{name}_total": f"{name}_gain" for name in self._totals}

    def _published(self) -> dict[int, Version]:
        table = self._filters.table
        self._versions = {
            number: self._versions.get(number) or table.version(number)
            for number in table.numbers()
        }
        return {
            number: version
            for number, version in self._versions.items()
            if "delivered_on" in version.notes
        }

    def _is_stored(self, batch_id: int) -> bool:
        return is_batch_committed(self._reports, batch_id)

    def _handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._is_stored(batch_id):
            discard(batch)
            return
        with persisted(batch):
            version_by_day = self._extend_calendar(
                batch.agg(collect_set("day")).first()[0]
            )
            days = lit(list(version_by_day)).cast("array<date>")
            version_lookup = map_from_arrays(
                days, lit(list(version_by_day.values())).cast("array<int>")
            )
            views = batch.filter("ever IS NULL").withColumn(
                "filter_version", version_lookup[col("day")]
            )
            reason = when(isnull("user_id"), "no_user").when(
                isnull("filter_version"), "before_first_filters"
            )
            checked_views = views.select(
                "asset_id", "user_id", "received_at", reason.alias("reason")
            )
            self._rejects.append(batch_id, checked_views.filter("reason IS NOT NULL"))
            record_deltas = views.filter(reason.isNull()).selectExpr(
                "filter_version", "1L AS records"
            )
            user_deltas = self._user_changes(
                self._tagged_visits(batch, version_lookup, set(version_by_day.values()))
            )
            self._reports.replace(
                self._with_totals(record_deltas, user_deltas),
                notes={"batch_id": batch_id, "days": version_by_day},
            )

    def _extend_calendar(self, days: list[date]) -> dict[str, int | None]:
        """Map every day seen so far to its filter version, or to None if it precedes the first delivery."""
        deliveries = sorted(
            (version.notes["delivered_on"], number)
            for number, version in self._published().items()
        )
        delivery_dates, version_numbers = zip(*deliveries)
        version_by_day = {
            str(day): (None, *version_numbers)[bisect_right(delivery_dates, str(day))]
            for day in days
        }
        return version_by_day | self._reports.notes().get("days", {})

    def _tagged_visits(
        self, batch: DataFrame, version_lookup: Column, active_versions: set[int | None]
    ) -> DataFrame:
        """Return all (user, version) rows for users who are new to any version, with segment flags and `is_new`."""

        def get_distinct_versions(days: Column) -> Column:
            return array_distinct(
                array_compact(transform(days, lambda day: version_lookup[day]))
            )

        user_days = batch.filter("user_id IS NOT NULL").groupBy("user_id", "day")
        user_days = user_days.agg(
            F.expr("max(ever) = count_if(ever IS NULL) AS is_new"),
            F.max("days").alias("days"),
        )
        new_days = F.expr("collect_set(if(is_new, day, NULL)) AS new")
        users = user_days.groupBy("user_id").agg(F.max("days").alias("days"), new_days)
        user_versions = (
            users.withColumns(
                {
                    "now": get_distinct_versions(col("days")),
                    "before": get_distinct_versions(array_except("days", "new")),
                }
            )
            .filter("size(now) > size(before)")
            .selectExpr("user_id", "before", "explode(now) AS filter_version")
            .selectExpr(
                "user_id",
                "filter_version",
                "NOT array_contains(before, filter_version) AS is_new",
            )
        )
        version_numbers = sorted(active_versions - {None}) or [min(self._published())]
        if version_numbers != self._loaded:
            self._loaded, self._tag = version_numbers, self._load(version_numbers)
        return self._tag(user_versions).withColumn(f"in_{ALL_USERS_SEGMENT}", lit(True))

    def _load(self, version_numbers: list[int]) -> Callable[[DataFrame], DataFrame]:
        """Release loaded filters, load these versions, and return a function that tags rows by `filter_version`."""
        self._resident.close()
        tables = {
            number: self._filters.load(self._segments, self._versions[number])
            for number in version_numbers
        }
        tables_with_version = [
            table.withColumn("filter_version", lit(number))
            for number, table in tables.items()
        ]
        filters = reduce(
            DataFrame.unionByName,
            [table.drop("members") for table in tables_with_version],
        )
        if measure_table_bytes(filters) > get_broadcast_limit(self._spark):
            return partial(self._tag_by_join, filters)
        banks = [FilterBank.of(table, self._segments) for table in tables.values()]
        bank_index = (
            array_position(lit(version_numbers), col("filter_version")).cast("int") - 1
        )
        return self._resident.enter_context(
            resident_banks(banks, "user_id", bank_index)
        )

    def _tag_by_join(self, filters: DataFrame, user_versions: DataFrame) -> DataFrame:
        for name in self._segments:
            segment_filters = filters.filter(col("segment") == name).drop("segment")
            user_versions = probe_matching_filter(
                user_versions, "user_id", segment_filters
            ).withColumnRenamed("accepted", f"in_{name}")
        return user_versions

    def _user_changes(self, user_versions: DataFrame) -> DataFrame:
        """Compute per-version deltas to user counts and totals as users are added or move to an earlier version."""
        user_window = Window.partitionBy("user_id")
        for prefix, predicate in (("now", "true"), ("before", "NOT is_new")):
            first_versions = {
                name: F.expr(
                    f"min(if(in_{name} AND {predicate}, filter_version, NULL))"
                )
                for name in self._names
            }
            user_versions = user_versions.withColumns(
                {
                    f"{prefix}_{name}": expr.over(user_window)
                    for name, expr in first_versions.items()
                }
            )
            if OVERLAP in self._totals:
                overlap_version = all_segments_entry_time(
                    [f"{prefix}_{name}" for name in self._segments]
                )
                user_versions = user_versions.withColumn(
                    f"{prefix}_{OVERLAP}", overlap_version
                )
        delta_template = "bigint(filter_version <=> now_{0}) - bigint(filter_version <=> before_{0}) AS {0}_gain"
        return user_versions.selectExpr(
            "filter_version",
            *[f"bigint(is_new AND in_{name}) AS {name}_users" for name in self._names],
            *map(delta_template.format, self._totals),
        )

    def _with_totals(self, *deltas: DataFrame) -> DataFrame:
        """Add the deltas to the stored reports and compute running totals. The window sees one row per version."""
        additive_columns = [*self._counts(), *self._total_columns().values()]
        zero_rows = [
            (
                number,
                date.fromisoformat(version.notes["delivered_on"]),
                *[0] * len(additive_columns),
            )
            for number, version in self._published().items()
        ]
        schema = ", ".join(
            [
                "filter_version int",
                "delivered_on date",
                *[f"{name} bigint" for name in additive_columns],
            ]
        )
        combined = constant_table(self._spark, zero_rows, schema)
        for df in (
            *deltas,
            *([self._reports.read()] if self._reports.current() else []),
        ):
            combined = combined.unionByName(df, allowMissingColumns=True)
        reports = combined.groupBy("filter_version").agg(
            F.max("delivered_on").alias("delivered_on"), *sum_columns(*additive_columns)
        )
        running_window = Window.orderBy("delivered_on", "filter_version")
        return reports.withColumns(
            {
                total: F.sum(delta).over(running_window)
                for total, delta in self._total_columns().items()
            }
        )
