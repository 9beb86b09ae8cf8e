"""Streaming jobs that process the backlog of messages retained in the warehouse, then stop.

Each job reads the table's files in place, in batches of at most `batch_bytes`. A rerun with the same output
processes only new files. Final results do not depend on how rows are distributed across files or
batches. The `count` and `follow` commands run the same jobs against a live broker or folder.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    octet_length,
)
from pyspark.sql.streaming import StreamingQuery

from crowdgauge.functions.bloom import FilterShape
from crowdgauge.functions.columns import coalesce_zero
from crowdgauge.functions.segments import DEFAULT_SEGMENTS, unpivot_segments
from crowdgauge.operators.bloom_probe import count_hits
from crowdgauge.operators.parsing import (
    filter_valid_rows,
    check_segment_lines,
    check_view_ids,
    check_views,
)
from crowdgauge.operators.report import ESTIMATED, EXACT, ReportSpec
from crowdgauge.plans.filter_building import publish_deliveries, store_provider_filters
from crowdgauge.sources.files import Folder
from crowdgauge.sources.filter_store import FilterStore
from crowdgauge.sources.messages import (
    MAX_BATCH_BYTES,
    VIEW_TOPIC,
    read_message_folder,
    stream_parquet,
    filter_by_topics,
)
from crowdgauge.sources.scratch import resolve_output_folder
from crowdgauge.sources.tables import SCHEMAS, read_table, table_path
from crowdgauge.streaming.audience import AudienceStream, Report
from crowdgauge.streaming.event_time import ViewingMinutes
from crowdgauge.streaming.feeds import FirstSeenFeed, OverlapFeed
from crowdgauge.streaming.filter_updates import FilterUpdates
from crowdgauge.streaming.live_tables import AssetUniques, PeriodUniques, SlidingUniques
from crowdgauge.streaming.logs import BatchTimes, MessageArchive, SenderLog
from crowdgauge.streaming.rollover import FilterRollover
from crowdgauge.streaming.runner import BACKLOG, EVERY_SECOND
from crowdgauge.streaming.series import ReportSeries
from crowdgauge.streaming.tagging import Tagger, lookup_tagger, pinned_filter_tagger

_SIMULATED_CRASH_MESSAGE = "Stopped on purpose by the recovery drill"


class StreamJob(Protocol):
    """Interface for a `crowdgauge.streaming` job that maintains a single table."""

    def start(self, stream: DataFrame, interval: str | None, /) -> StreamingQuery: ...

    def read(self) -> DataFrame: ...


def stream_audience_report(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the main job, which estimates the view topic's unique users, and return the totals after the last batch."""
    return _count_views(
        spark,
        data_dir,
        AudienceStream(
            spark, resolve_output_folder(spark, output), ESTIMATED, strict=strict
        ),
    )


def stream_exact_audience_report(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the main job with exact counts and return the totals after the last batch."""
    return _count_views(
        spark,
        data_dir,
        AudienceStream(
            spark, resolve_output_folder(spark, output), EXACT, strict=strict
        ),
    )


def stream_bloom_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    filters: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Estimate unique users in id-only views, with segments from the provider's stored Bloom filters.

    `filters` is the output folder of `build_filters`. The job fails if the filters are missing, and pins the
    version it first loaded. If `filters` is omitted, the first run builds them in the job's own output folder.
    """
    return _count_ids_by_filters(
        spark,
        data_dir,
        resolve_output_folder(spark, output),
        filters,
        ESTIMATED,
        strict,
    )


def stream_bloom_exact_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    filters: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count exact unique users in id-only views, so that Bloom filter false positives are the only source of error.

    See `stream_bloom_report` for `filters`.
    """
    return _count_ids_by_filters(
        spark, data_dir, resolve_output_folder(spark, output), filters, EXACT, strict
    )


def stream_lookup_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count exact unique users in id-only views, with segments looked up directly in the segment files."""
    folder = resolve_output_folder(spark, output)
    segment_rows = filter_valid_rows(
        check_segment_lines(read_table(spark, data_dir, "segment_lines"))
    )
    with lookup_tagger(segment_rows, DEFAULT_SEGMENTS, folder) as tagger:
        return _count_ids(spark, data_dir, AudienceStream(spark, folder, EXACT), tagger)


def stream_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count exact lifetime users across the archive and the stream, and how many the stream added."""
    job = AudienceStream(spark, resolve_output_folder(spark, output), EXACT)
    if not job.is_warm():
        job.warm_start(read_table(spark, data_dir, "page_views"))
    total_column = "exact_{}_total".format
    initial_totals = job.starting_totals().select(
        unpivot_segments(EXACT.totals, archive_users=total_column)
    )
    final_totals = _count_views(spark, data_dir, job).select(
        unpivot_segments(EXACT.totals, total_users=total_column)
    )
    return initial_totals.join(final_totals, "segment").withColumn(
        "added_users", col("total_users") - col("archive_users")
    )


def stream_restart_recovery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Test failure recovery by crashing the exact job once mid-batch, restarting it and reconciling its reports.

    The crash is injected after a report is written and before its batch is committed. For each segment, new users
    across all reports must still sum to the last report's total. The test reads its own landed copy of the
    topic, whose separate files per broker partition produce multiple batches even from a single archive file.
    """
    folder = resolve_output_folder(spark, output)
    archive = MessageArchive(spark, f"{folder}/landed")
    files = _process_backlog(
        archive, _read_view_topic(spark, data_dir, batch_bytes)
    ).inputFiles()
    batch_bytes = min(batch_bytes, Folder(spark, archive.path).size() // 2 + 1)
    views = check_views(read_message_folder(spark, archive.path, None, batch_bytes))

    def simulate_crash(report: Report) -> None:
        if report["batch_id"] > 0 or len(files) == 1:
            raise InterruptedError(_SIMULATED_CRASH_MESSAGE)

    try:
        AudienceStream(spark, folder, EXACT, on_report=simulate_crash).start(
            views, BACKLOG
        ).awaitTermination()
    except StreamingQueryException as error:
        if _SIMULATED_CRASH_MESSAGE not in str(error):
            raise
    restarted_job = AudienceStream(spark, folder, EXACT)
    restarted_job.start(views, BACKLOG).awaitTermination()

    totals = restarted_job.reports().agg(
        *[F.sum(f"records_{name}").alias(f"records_{name}") for name in EXACT.names],
        *[F.sum(f"exact_{name}_new").alias(f"new_{name}") for name in EXACT.names],
        *[
            max_by(f"exact_{name}_total", "batch_id").alias(f"total_{name}")
            for name in EXACT.names
        ],
    )
    return totals.fillna(0).select(
        unpivot_segments(
            EXACT.names,
            records="records_{}".format,
            new_users="new_{}".format,
            total_users="total_{}".format,
        )
    )


def stream_running_approx(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return per-batch and cumulative user estimates for the view topic."""
    columns = [name for name in ESTIMATED.count_columns if "overlap" not in name]
    return _run_batch_reports(spark, data_dir, output, ESTIMATED, batch_bytes).select(
        "batch_id", "records", *columns
    )


def stream_running_approx_overlap(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return the estimated lifetime users of the two segments and their overlap after each batch."""
    columns = [f"approx_{name}_total" for name in ESTIMATED.totals[1:]]
    return _run_batch_reports(spark, data_dir, output, ESTIMATED, batch_bytes).select(
        "batch_id", *columns
    )


def stream_running_exact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return exact active, new and cumulative user counts for each batch of the view topic."""
    columns = [
        f"exact_{name}_{scope}"
        for name in EXACT.names
        for scope in ("batch", "new", "total")
    ]
    return _run_batch_reports(spark, data_dir, output, EXACT, batch_bytes).select(
        "batch_id", "records", *columns
    )


def stream_running_exact_overlap(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return exact new and cumulative counts of users in both segments for each batch."""
    reports = _run_batch_reports(spark, data_dir, output, EXACT, batch_bytes)
    return reports.select("batch_id", "exact_overlap_new", "exact_overlap_total")


def stream_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return the start time, end time and record count of each one-second batch of the view topic."""
    job = BatchTimes(spark, resolve_output_folder(spark, output))
    query = job.start(_read_view_topic(spark, data_dir, batch_bytes), EVERY_SECOND)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return job.read()


def read_view_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topics: str = "site_views,app_views",
) -> DataFrame:
    """Archive the given topics to `messages`, and summarize the archived messages per topic and partition."""
    job = MessageArchive(spark, resolve_output_folder(spark, output))
    archived_messages = _process_backlog(
        job,
        filter_by_topics(_read_table_stream(spark, data_dir, "view_messages"), topics),
    )
    return archived_messages.groupBy("topic", "partition_no").agg(
        count("*").alias("messages"),
        count_if(isnull("payload")).alias("null_payloads"),
        coalesce_zero(F.sum(octet_length("payload"))).alias("payload_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.max("received_at").alias("last_received_at"),
    )


def stream_views_per_user(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count total views per user key. Per-batch counts are stored in `views`."""
    return _process_backlog(
        SenderLog(spark, resolve_output_folder(spark, output)),
        _read_view_topic(spark, data_dir),
    )


def stream_asset_uniques(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live table of each asset's estimated lifetime users, per segment and for their overlap."""
    return _process_backlog(
        AssetUniques(spark, resolve_output_folder(spark, output)),
        _read_view_topic(spark, data_dir),
    )


def stream_batch_uniques(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate unique users in one-second tumbling windows, overall and per segment."""
    return _process_backlog(
        PeriodUniques(spark, resolve_output_folder(spark, output)),
        _read_view_topic(spark, data_dir),
    )


def stream_sliding_uniques(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate active users in id-only views over a five-minute window that slides every minute."""
    return _process_backlog(
        SlidingUniques(spark, resolve_output_folder(spark, output)),
        _read_table_stream(spark, data_dir, "id_messages"),
    )


def stream_carry_forward(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return a gap-free series of exact one-second reports, forward-filling totals for seconds with no events."""
    return _process_backlog(
        ReportSeries(spark, resolve_output_folder(spark, output)),
        _read_view_topic(spark, data_dir, batch_bytes),
    )


def stream_event_time_uniques(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Count exact users per event-time minute. Views that are too late or have invalid timestamps go to `rejected`.

    Archive files are not ordered by time, so window state is never evicted.
    """
    job = ViewingMinutes(spark, resolve_output_folder(spark, output), max_disorder=None)
    return _process_backlog(job, _read_view_topic(spark, data_dir, batch_bytes))


def stream_first_seen_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return one row per user, with the timestamp and asset of their first view."""
    job = FirstSeenFeed(spark, resolve_output_folder(spark, output))
    return _process_backlog(
        job, _read_table_stream(spark, data_dir, "page_views", batch_bytes)
    ).drop("batch_id")


def stream_overlap_entries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return one row per user seen in both segments, with the time they entered the overlap."""
    job = OverlapFeed(spark, resolve_output_folder(spark, output))
    return _process_backlog(job, _read_view_topic(spark, data_dir, batch_bytes)).drop(
        "batch_id"
    )


def stream_filter_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the Bloom filters in `filters` from views with declared segments, then probe them with user profiles."""
    profiles = read_table(spark, data_dir, "user_profiles")
    user_count = profiles.count()
    shape = FilterShape.standard(user_count)
    job = FilterUpdates(spark, resolve_output_folder(spark, output), shape)
    hits = count_hits(
        profiles,
        "user_id",
        _process_backlog(job, _read_table_stream(spark, data_dir, "page_views")),
    )
    return (
        job.views_added()
        .join(hits, "segment", "left")
        .select(
            "segment",
            lit(shape.num_bits).cast("bigint").alias("num_bits"),
            "views",
            lit(user_count).cast("bigint").alias("probed"),
            coalesce_zero("hits").alias("hits"),
        )
    )


def stream_filter_rollover(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    filters: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Count exact users per published filter version and cumulatively, with segments from the version then in effect.

    `filters` is a folder maintained by `publish-filters`. If it is omitted, the deliveries that are due are first
    published to the job's own output folder. The result is empty before the first delivery.
    """
    folder = resolve_output_folder(spark, output)
    job = FilterRollover(spark, folder, filters or folder)
    if filters is None:
        publish_deliveries(read_table(spark, data_dir, "segment_lines"), folder)
        if not FilterStore(spark, folder).exists():
            return job.read().drop("filter_version")
    return _process_backlog(
        job, _read_table_stream(spark, data_dir, "page_views", batch_bytes)
    ).drop("filter_version")


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, table), SCHEMAS[table], batch_bytes
    )


def _read_view_topic(
    spark: SparkSession, data_dir: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    return filter_by_topics(
        _read_table_stream(spark, data_dir, "view_messages", batch_bytes), VIEW_TOPIC
    )


def _process_backlog(job: StreamJob, stream: DataFrame) -> DataFrame:
    job.start(stream, BACKLOG).awaitTermination()
    return job.read()


def _count_views(spark: SparkSession, data_dir: str, job: AudienceStream) -> DataFrame:
    job.start(
        check_views(_read_view_topic(spark, data_dir)), BACKLOG
    ).awaitTermination()
    return job.totals()


def _count_ids(
    spark: SparkSession, data_dir: str, job: AudienceStream, tagger: Tagger
) -> DataFrame:
    job.start(
        check_view_ids(_read_table_stream(spark, data_dir, "id_messages")),
        BACKLOG,
        tagger,
    ).awaitTermination()
    return job.totals().drop("malformed")


def _count_ids_by_filters(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    filters: str | None,
    spec: ReportSpec,
    strict: bool,
) -> DataFrame:
    if filters is None and not FilterStore(spark, folder).exists():
        store_provider_filters(spark, data_dir, folder)
    with pinned_filter_tagger(
        spark, filters or folder, list(spec.segments), folder
    ) as tagger:
        return _count_ids(
            spark, data_dir, AudienceStream(spark, folder, spec, strict=strict), tagger
        )


def _run_batch_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    spec: ReportSpec,
    batch_bytes: int,
) -> DataFrame:
    job = AudienceStream(spark, resolve_output_folder(spark, output), spec)
    job.start(
        check_views(_read_view_topic(spark, data_dir, batch_bytes)), BACKLOG
    ).awaitTermination()
    return job.reports()
