"""Count unique users in tables and streams: overall, per segment and in the overlap of segments."""

from __future__ import annotations

import inspect
import logging
import typing
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.functions.bloom import (
    DEFAULT_NUM_HASHES,
    DEFAULT_NUM_KEYS,
    DEFAULT_SEED,
    FilterShape,
)
from crowdgauge.functions.periods import GRAINS
from crowdgauge.functions.segments import DEFAULT_SEGMENTS, Segments
from crowdgauge.functions.sketches import DEFAULT_PRECISION
from crowdgauge.operators import parsing
from crowdgauge.operators.bloom_build import describe_filters
from crowdgauge.operators.erasure import AudienceState
from crowdgauge.operators.report import ReportSpec
from crowdgauge.operators.report_text import format_batch_report
from crowdgauge.plans.catalog import JOBS
from crowdgauge.plans.filter_building import (
    build_filters_from_files,
    merge_files_into_filters,
    merge_stored_filters,
    publish_deliveries,
)
from crowdgauge.plans.records import load_segment_files
from crowdgauge.plans.reports import store_report
from crowdgauge.plans.stores import erase_from_state
from crowdgauge.session import build_session
from crowdgauge.sources import messages
from crowdgauge.sources.text import read_segment_files
from crowdgauge.sources.versioned import VersionedTable, overwrite_table
from crowdgauge.streaming.audience import AudienceStream
from crowdgauge.streaming.event_time import ViewingMinutes
from crowdgauge.streaming.feeds import FirstSeenFeed, OverlapFeed
from crowdgauge.streaming.filter_updates import FilterUpdates
from crowdgauge.streaming.live_tables import AssetUniques, PeriodUniques, SlidingUniques
from crowdgauge.streaming.logs import BatchTimes, MessageArchive, SenderLog
from crowdgauge.streaming.rollover import FilterRollover
from crowdgauge.streaming.runner import BACKLOG, EVERY_SECOND
from crowdgauge.streaming.series import ReportSeries
from crowdgauge.streaming.tagging import Tagger, lookup_tagger, pinned_filter_tagger

LIVE_JOBS = {
    "archive": MessageArchive,
    "batches": BatchTimes,
    "senders": SenderLog,
    "assets": AssetUniques,
    "seconds": PeriodUniques,
    "sliding": SlidingUniques,
    "viewing-minutes": ViewingMinutes,
    "overlap-feed": OverlapFeed,
    "report-series": ReportSeries,
    "first-seen": FirstSeenFeed,
    "filter-updates": FilterUpdates,
    "filter-rollover": FilterRollover,
}

# The jobs that take typed views instead of messages, and how the payloads are read for them.
_PARSERS = {
    FirstSeenFeed: parsing.check_view_ids,
    FilterUpdates: parsing.check_views,
    FilterRollover: parsing.check_view_ids,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("crowdgauge").setLevel(logging.INFO)
    args.command(build_session(), args)


def count(spark: SparkSession, args: Namespace) -> None:
    """Follow a view topic and report its unique users per batch and so far."""
    spec = _spec(args)
    job = AudienceStream(
        spark,
        args.output,
        spec,
        strict=args.strict,
        on_report=lambda row: print(format_batch_report(row, spec), flush=True),
    )
    if args.warm_start and not job.is_warm():
        job.warm_start(spark.read.parquet(args.warm_start))
    with _create_tagger(spark, args, spec.segments) as tagger:
        check = parsing.check_view_ids if tagger else parsing.check_views
        job.start(
            check(_read_messages(spark, args)), args.interval, tagger
        ).awaitTermination()


def follow(spark: SparkSession, args: Namespace) -> None:
    """Follow topics with one of the other stream jobs."""
    job = LIVE_JOBS[args.job]
    rows = _read_messages(spark, args)
    options = {}
    if "show_rows" in args:
        options["on_batch"] = lambda table: table.show(args.show_rows, truncate=False)
    if "capacity" in args:
        options["shape"] = FilterShape.standard(args.capacity)
    if "filters" in args:
        options["filters"] = args.filters
    if job in _PARSERS:
        rows = parsing.filter_valid_rows(_PARSERS[job](rows))
    job(spark, args.output, **options).start(rows, args.interval).awaitTermination()


def report(spark: SparkSession, args: Namespace) -> None:
    """Write the audience report of any event table, as the table `report` and as the text `log`."""
    store_report(
        spark.read.parquet(args.table),
        args.output,
        GRAINS[args.period],
        _spec(args),
        key=args.key,
        time=args.time,
        users=spark.read.parquet(args.users) if args.users else None,
        as_text=True,
    )


def load_segments(spark: SparkSession, args: Namespace) -> None:
    """Load segment files into the typed table `segments`, with malformed lines in its part "rejected"."""
    load_segment_files(spark, args.files, args.output, args.strict)


def build_filters(spark: SparkSession, args: Namespace) -> None:
    """Turn segment files into one stored Bloom filter per segment, and count the hits of each."""
    summary = build_filters_from_files(
        spark,
        args.files,
        args.output,
        segments=_segments(args),
        num_bits=args.bits,
        num_hashes=args.hashes,
        seed=args.seed,
        strict=args.strict,
    )
    summary.show(truncate=False)


def merge_filters(spark: SparkSession, args: Namespace) -> None:
    """Fold the filters of further deliveries into stored ones, and show how full they now are."""
    describe_filters(merge_stored_filters(spark, args.output, args.filters)).show(
        truncate=False
    )


def fold_delivery(spark: SparkSession, args: Namespace) -> None:
    """Add the segment files of one delivery to stored filters."""
    merge_files_into_filters(
        spark, args.files, args.output, segments=_segments(args), strict=args.strict
    ).show(truncate=False)


def publish_filters(spark: SparkSession, args: Namespace) -> None:
    """From the segment files of all deliveries, publish a version of the filters for each new one."""
    publish_deliveries(read_segment_files(spark, args.files), args.output)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase users from stored audience state, and count the sketches that were kept, rebuilt and dropped."""
    views = spark.read.parquet(args.views)
    users = spark.read.parquet(args.users)
    erase_from_state(AudienceState(spark, args.state), views, users).groupBy(
        "outcome"
    ).count().show()


def publish_views(spark: SparkSession, args: Namespace) -> None:
    """Send archived views to a Kafka topic. Those that a line cannot carry go to the table `rejected`."""
    encoded = parsing.encode_views(spark.read.parquet(args.table))
    overwrite_table(parsing.rejected(encoded).drop("line"), f"{args.output}/rejected")
    messages.publish_lines(parsing.filter_valid_rows(encoded), args.brokers, args.topic)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job over the warehouse tables. With an output folder, its rows go to the table `result`."""
    job = JOBS[args.job]
    options = {
        name: getattr(args, name)
        for name in list(inspect.signature(job).parameters)[2:]
    }
    result = job(spark, args.data, **options)
    (overwrite_table(result, f"{args.output}/result") if args.output else result).show(
        truncate=False
    )


def show(spark: SparkSession, args: Namespace) -> None:
    """List the folders that hold the current version of a stored table, and show its first rows."""
    table = VersionedTable(spark, args.table)
    print("\n".join(table.folders(args.part)))
    table.read(args.part).show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="crowdgauge", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=_get_docstring_summary(command), description=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    options = add(count)
    _add_stream_options(options)
    _add_report_options(options)
    options.add_argument(
        "--strict", action="store_true", help="fail on a malformed message"
    )
    options.add_argument(
        "--warm-start",
        metavar="TABLE",
        help="start from the users of this Parquet archive of views",
    )
    id_only = options.add_mutually_exclusive_group()
    id_only.add_argument(
        "--filters",
        metavar="FOLDER",
        help="for id-only messages: the output of build-filters",
    )
    id_only.add_argument(
        "--segment-files",
        nargs="+",
        metavar="PATH",
        help="for id-only messages: look users up here",
    )

    jobs = add(follow).add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in LIVE_JOBS.items():
        _add_live_job_options(
            jobs.add_parser(
                name, help=_get_docstring_summary(job), description=job.__doc__
            ),
            job,
        )

    options = add(report)
    options.add_argument("--table", required=True, help="Parquet table of events")
    options.add_argument("--output", required=True, metavar="FOLDER")
    options.add_argument(
        "--key", default="user_id", help="the column that names the user"
    )
    options.add_argument(
        "--time",
        default="received_at",
        help="the column that places an event in a period",
    )
    options.add_argument("--period", choices=GRAINS, default="hour")
    options.add_argument(
        "--users",
        metavar="TABLE",
        help="one row per key; segments are then conditions on these",
    )
    _add_report_options(options)

    _add_segment_file_options(add(load_segments))

    options = add(build_filters)
    _add_segment_file_options(options)
    options.add_argument(
        "--bits", type=int, help="default: 7,298,441 for every started million lines"
    )
    options.add_argument("--hashes", type=int, default=DEFAULT_NUM_HASHES)
    options.add_argument("--seed", type=int, default=DEFAULT_SEED)
    _add_segment_option(options)

    options = add(merge_filters)
    options.add_argument(
        "--filters",
        required=True,
        nargs="+",
        metavar="FOLDER",
        help="outputs of build-filters",
    )
    options.add_argument(
        "--output", required=True, metavar="FOLDER", help="whose filters are extended"
    )

    options = add(fold_delivery)
    _add_segment_file_options(options)
    _add_segment_option(options)

    options = add(publish_filters)
    options.add_argument(
        "--files",
        required=True,
        nargs="+",
        metavar="PATH",
        help="dated like segments-20241202.csv",
    )
    options.add_argument("--output", required=True, metavar="FOLDER")

    options = add(erase)
    options.add_argument(
        "--state",
        required=True,
        metavar="FOLDER",
        help="the output of the job erase_users",
    )
    options.add_argument(
        "--views",
        required=True,
        metavar="TABLE",
        help="the Parquet archive that it was built from",
    )
    options.add_argument(
        "--users",
        required=True,
        metavar="TABLE",
        help="Parquet table with the column user_id",
    )

    options = add(publish_views)
    options.add_argument("--table", required=True, help="Parquet archive of views")
    options.add_argument("--brokers", required=True)
    options.add_argument("--topic", default=messages.VIEW_TOPIC)
    options.add_argument("--output", required=True, metavar="FOLDER")

    jobs = add(run).add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_options(
            jobs.add_parser(
                name, help=_get_docstring_summary(job), description=job.__doc__
            ),
            job,
        )

    options = add(show)
    options.add_argument("table", metavar="FOLDER")
    options.add_argument(
        "--part", action="append", help="only this part, such as 'accepted' or a day"
    )
    return parser


def _add_stream_options(options: ArgumentParser) -> None:
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka bootstrap servers")
    source.add_argument("--folder", help="Parquet files of messages")
    source.add_argument(
        "--text-folder", metavar="FOLDER", help="text files with one payload per line"
    )
    options.add_argument(
        "--topics",
        default=messages.VIEW_TOPIC,
        help="comma-separated; default: %(default)s",
    )
    options.add_argument(
        "--kafka-option",
        action="append",
        type=_named_value,
        default=[],
        metavar="NAME=VALUE",
        help="for the connector",
    )
    options.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="give the same folder again to resume",
    )
    options.add_argument(
        "--interval",
        default=EVERY_SECOND,
        help="time between batches; default: %(default)s",
    )
    options.add_argument(
        "--backlog",
        dest="interval",
        action="store_const",
        const=BACKLOG,
        help="stop after the messages that are there",
    )


def _add_live_job_options(options: ArgumentParser, job: type) -> None:
    _add_stream_options(options)
    needs = inspect.signature(job).parameters
    if "on_batch" in needs:
        options.add_argument(
            "--show-rows",
            type=int,
            default=20,
            help="of each batch's table; default: %(default)s",
        )
    if "shape" in needs:
        options.add_argument(
            "--capacity",
            type=int,
            default=DEFAULT_NUM_KEYS,
            help="users per filter at 3%% error",
        )
    if "filters" in needs:
        options.add_argument(
            "--filters",
            required=True,
            metavar="FOLDER",
            help="the output of publish-filters",
        )


def _add_segment_file_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--files",
        required=True,
        nargs="+",
        metavar="PATH",
        help="lines of user,age band,gender",
    )
    options.add_argument("--output", required=True, metavar="FOLDER")
    options.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )


def _add_report_options(options: ArgumentParser) -> None:
    _add_segment_option(options)
    options.add_argument(
        "--overlap",
        nargs="*",
        metavar="SEGMENT",
        help="the segments to intersect; default: all",
    )
    options.add_argument(
        "--approx",
        action=BooleanOptionalAction,
        default=True,
        help="estimate; on by default",
    )
    options.add_argument(
        "--exact",
        action=BooleanOptionalAction,
        default=False,
        help="count exactly; off by default",
    )
    options.add_argument(
        "--precision",
        type=int,
        default=DEFAULT_PRECISION,
        help="sketches have 2^PRECISION registers",
    )


def _add_segment_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--segment",
        action="append",
        type=_named_value,
        metavar="NAME=CONDITION",
        help=f"a SQL condition, once per segment; default: {' and '.join(DEFAULT_SEGMENTS)}",
    )


def _add_job_options(options: ArgumentParser, job: Callable) -> None:
    """One option for each optional parameter of the job."""
    options.add_argument(
        "--data", required=True, metavar="FOLDER", help="where the warehouse tables are"
    )
    options.add_argument("--output", metavar="FOLDER")
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in ("spark", "data_dir", "output"):
            value_type, *_ = typing.get_args(hints[name]) or [hints[name]]
            kind = (
                {"action": BooleanOptionalAction}
                if value_type is bool
                else {"type": value_type}
            )
            flag = f"--{name.replace('_', '-')}"
            options.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kind
            )


def _get_docstring_summary(documented: Callable) -> str:
    return inspect.getdoc(documented).splitlines()[0].replace("%", "%%")


def _named_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name.strip(), value


def _segments(args: Namespace) -> Segments:
    return dict(args.segment or DEFAULT_SEGMENTS)


def _spec(args: Namespace) -> ReportSpec:
    return ReportSpec(
        _segments(args), args.overlap, args.approx, args.exact, args.precision
    )


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.brokers:
        backlog = args.interval is BACKLOG
        return messages.read_kafka(
            spark, args.brokers, args.topics, backlog, **dict(args.kafka_option)
        )
    if args.text_folder:
        return messages.read_line_folder(
            spark, args.text_folder, messages.parse_topic_names(args.topics)[0]
        )
    return messages.read_message_folder(spark, args.folder, args.topics)


def _create_tagger(
    spark: SparkSession, args: Namespace, segments: Segments
) -> AbstractContextManager[Tagger | None]:
    if args.filters:
        return pinned_filter_tagger(spark, args.filters, list(segments), args.output)
    if args.segment_files:
        checked = parsing.check_segment_lines(
            read_segment_files(spark, args.segment_files)
        )
        return lookup_tagger(
            parsing.filter_valid_rows(checked, args.strict), segments, args.output
        )
    return nullcontext()
