"""Main streaming job: per-batch and cumulative unique users, overall, per segment and in the segment overlap."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from crowdgauge.functions import sketches
from crowdgauge.functions.columns import coalesce_zero, sum_where, sum_columns
from crowdgauge.operators.report import (
    ESTIMATED,
    ReportSpec,
    all_of,
    build_estimate_columns,
)
from crowdgauge.sources.constants import constant_table
from crowdgauge.sources.files import Folder
from crowdgauge.sources.messages import stream_parquet
from crowdgauge.sources.scratch import persisted
from crowdgauge.sources.versioned import VersionedTable
from crowdgauge.streaming.runner import (
    EVERY_SECOND,
    StateMismatchError,
    start_stream,
    utc_now,
)
from crowdgauge.streaming.sightings import (
    with_reject_columns,
    get_reject_log,
    get_rejected_messages,
    aggregate_batch_users,
    with_user_history,
)
from crowdgauge.streaming.sinks import BatchLog, discard
from crowdgauge.streaming.tagging import Tagger, build_tagged_spec

Report = Mapping[str, Any]


class MalformedMessageError(ValueError):
    """Raised when a job in strict mode encounters a malformed message."""


class AudienceStream:
    """Aggregates a stream of validated messages into an output folder, from which it can be resumed.

    Each batch appends one row to `reports`. The row includes the cumulative totals and sketches needed by
    the next batch, so writing it commits the report and the state atomically. Exact counting also stores
    the cumulative user sets in `checkpoint`. Malformed messages are written to `rejected`, or fail the
    batch in `strict` mode. `on_report` is called with each report after it is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        spec: ReportSpec = ESTIMATED,
        *,
        strict: bool = False,
        on_report: Callable[[Report], None] | None = None,
    ) -> None:
        self._spark = spark
        self._spec = spec
        self._strict = strict
        self._on_report = on_report
        self._folder = Folder(spark, output)
        self._columns = _report_columns(spec)
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self._columns.items()
        )
        self._reports = BatchLog(spark, self._folder / "reports", schema)
        self._rejects = get_reject_log(spark, output)
        self._starting_users = VersionedTable(spark, self._folder / "starting_users")
        self._starting_totals = VersionedTable(spark, self._folder / "starting_totals")
        self._latest: Report = {}

    def is_warm(self) -> bool:
        """Return whether an initial state has been saved."""
        return self._starting_totals.current() is not None

    def warm_start(self, archive: DataFrame) -> None:
        """Bootstrap the initial state from the archive's users. No-op if that state already exists."""
        if self.is_warm():
            return
        if self._folder.exists("checkpoint"):
            raise StateMismatchError(
                f"The job in {self._folder.path} has already started from zero"
            )
        self._check_settings()
        segment_names = self._spec.names
        started_at = utc_now()
        users = self._starting_users.replace(
            archive.filter("user_id IS NOT NULL")
            .select(col("user_id").cast("bigint"), *self._spec.flags())
            .groupBy("user_id")
            .agg(*[bool_or(f"in_{name}").alias(f"in_{name}") for name in segment_names])
        )
        initial_batch = users.selectExpr(
            "*",
            "1L AS records",
            "NULL AS rejected",
            *[f"bigint(in_{name}) AS ever_{name}" for name in segment_names],
        )
        counts = count_batch(initial_batch, self._spec, previous={})
        self._starting_totals.replace(
            self._as_table(
                {**counts, "started_at": started_at, "finished_at": utc_now()}
            )
        )

    def start(
        self,
        validated_messages: DataFrame,
        interval: str | None = EVERY_SECOND,
        tagger: Tagger | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Segments come from `tagger` if given, otherwise from message predicates."""
        self._check_settings()
        self._require_unchanged(
            "segment_source.txt", tagger.source if tagger else "the messages"
        )
        messages = with_reject_columns(validated_messages)
        spec = self._spec
        if tagger:
            messages = tagger(messages)
            spec = build_tagged_spec(spec)
        events = messages.select("user_id", "records", "rejected", *spec.flags())
        if spec.exact:
            events = with_user_history(
                events, spec.names, tracked=self._with_starting_users(events)
            )
        return start_stream(
            events, self._folder.path, self._handle_batch, self._is_stored, interval
        )

    def reports(self) -> DataFrame:
        """Return one row per `batch_id` with timestamps, `records`, `malformed`, records per segment and user counts."""
        return self._reports.read().drop(
            *[f"so_far_{name}" for name in self._spec.names]
        )

    def rejected(self) -> DataFrame:
        return self._rejects.read()

    def starting_totals(self) -> DataFrame:
        """Return the initial totals from the warm start."""
        return self._starting_totals.read().select(*self._spec.total_columns)

    def totals(self) -> DataFrame:
        """Return one row with `records` and `malformed` summed over all batches, plus the latest cumulative totals."""
        reports = self.reports()
        if self.is_warm():
            initial_totals = self.starting_totals().withColumn("batch_id", lit(-1))
            reports = reports.unionByName(initial_totals, allowMissingColumns=True)
        return reports.agg(
            *sum_columns("records", "malformed"),
            *[
                coalesce_zero(max_by(name, "batch_id")).alias(name)
                for name in self._spec.total_columns
            ],
        )

    def _handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._reports.holds(batch_id):
            discard(batch)
            return
        started_at = utc_now()
        with persisted(batch):
            counts = count_batch(batch, self._spec, self._report_before(batch_id))
            if counts["malformed"] and self._strict:
                raise MalformedMessageError(
                    f"Malformed input in strict mode: {get_rejected_messages(batch).first()}"
                )
            if counts["malformed"]:
                self._rejects.append(batch_id, get_rejected_messages(batch))
        report = {
            **counts,
            "batch_id": batch_id,
            "started_at": started_at,
            "finished_at": utc_now(),
        }
        self._reports.append(batch_id, self._as_table(report))
        self._latest = report
        if self._on_report:
            self._on_report(report)

    def _report_before(self, batch_id: int) -> Report:
        if self._latest.get("batch_id") == batch_id - 1:
            return self._latest
        if batch_id > 0:
            return self._reports.read_batch(batch_id - 1).first().asDict()
        return self._starting_totals.read().first().asDict() if self.is_warm() else {}

    def _with_starting_users(self, events: DataFrame) -> DataFrame:
        """Seed the state with the warm-start users in the first batch, excluding them from that batch's counts."""
        if not self.is_warm():
            return events
        (folder,) = self._starting_users.folders()
        initial_users = stream_parquet(
            self._spark,
            folder,
            self._starting_users.read().schema,
            max_batch_bytes=None,
        )
        return events.drop("rejected").unionByName(
            initial_users.withColumn("records", lit(1))
        )

    def _is_stored(self, batch_id: int) -> bool:
        if self._spec.exact and self._folder.exists(f"checkpoint/commits/{batch_id}"):
            return self._reports.holds(batch_id) and self._folder.exists(
                "checkpoint/state"
            )
        return self._reports.holds(batch_id)

    def _check_settings(self) -> None:
        settings = {**vars(self._spec), "overlap": self._spec.overlapping}
        self._require_unchanged("settings.json", json.dumps(settings, default=str))

    def _require_unchanged(self, file_name: str, settings: str) -> None:
        """Save the settings on first use and reject changes, which would invalidate the cumulative totals."""
        if not self._folder.exists(file_name):
            self._folder.create_text(file_name, settings)
        elif (stored := self._folder.read_text(file_name)) != settings:
            raise StateMismatchError(
                f"The job in {self._folder.path} was started with {stored}, not {settings}"
            )

    def _as_table(self, report: Report) -> DataFrame:
        return constant_table(
            self._spark,
            [[report[name] for name in self._columns]],
            self._reports.schema,
        )


def count_batch(batch: DataFrame, spec: ReportSpec, previous: Report) -> Report:
    """Aggregate a batch of user events into one report row, updating the cumulative totals from `previous`."""
    df, agg_exprs = (
        _prepare_exact_aggregation(batch, spec)
        if spec.exact
        else (batch, _record_aggregates(spec))
    )
    if spec.approx:
        previous_sketches = {
            name: lit(previous.get(f"so_far_{name}")).cast("binary")
            for name in spec.names
        }
        cumulative_sketches = {
            f"so_far_{name}": sketches.union(f"sketch_{name}", previous_sketches[name])
            for name in spec.names
        }
        summary = (
            df.agg(*agg_exprs, *spec.sketches())
            .withColumns(cumulative_sketches)
            .withColumns(build_estimate_columns(spec))
        )
    else:
        summary = df.agg(*agg_exprs)

    counts = summary.first().asDict()
    counts["records"] = counts["records_all"]
    if spec.exact:
        for name in spec.totals:
            counts[f"exact_{name}_total"] = (
                previous.get(f"exact_{name}_total", 0) + counts[f"exact_{name}_new"]
            )
    return counts


def _record_aggregates(spec: ReportSpec) -> list[Column]:
    record_counts = [
        sum_where(f"in_{name}", "records").alias(f"records_{name}")
        for name in spec.names
    ]
    return [count("rejected").alias("malformed"), *record_counts]


def _prepare_exact_aggregation(
    batch: DataFrame, spec: ReportSpec
) -> tuple[DataFrame, list[Column]]:
    """Return the batch aggregated by user, and the aggregate expressions for record and exact user counts."""
    was_in_overlap = all_of(col(f"known_{name}") for name in spec.overlapping)
    is_in_overlap = all_of(col(f"ever_{name}") > 0 for name in spec.overlapping)
    users = aggregate_batch_users(
        batch, spec.names, also=[count("rejected").alias("malformed")]
    )
    return users.withColumn("new_overlap", is_in_overlap & ~was_in_overlap), [
        *sum_columns("malformed", *[f"records_{name}" for name in spec.names]),
        *[count_if(f"in_{name}").alias(f"exact_{name}_batch") for name in spec.names],
        *[count_if(f"new_{name}").alias(f"exact_{name}_new") for name in spec.totals],
    ]


def _report_columns(spec: ReportSpec) -> dict[str, str]:
    count_columns = [
        "records",
        "malformed",
        *[f"records_{name}" for name in spec.names],
        *spec.count_columns,
    ]
    if spec.exact:
        count_columns += [f"exact_{name}_new" for name in spec.totals]
    return {
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        **dict.fromkeys(count_columns, "bigint"),
        **{f"so_far_{name}": "binary" for name in spec.names if spec.approx},
    }
