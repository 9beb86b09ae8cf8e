"""Jobs that build, store, merge and validate Bloom filters. Each writes its filters to `filters`."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lead,
    lit,
)

from crowdgauge.functions.bloom import (
    SHAPE_COLUMNS,
    DEFAULT_NUM_HASHES,
    DEFAULT_SEED,
    FilterShape,
)
from crowdgauge.functions.segments import DEFAULT_SEGMENTS, Segments
from crowdgauge.operators import bloom_build
from crowdgauge.operators.bloom_audit import (
    audit_rule_filters,
    assert_no_false_negatives,
)
from crowdgauge.operators.bloom_build import build_segment_filters, describe_filters
from crowdgauge.operators.bloom_probe import (
    FilterBank,
    count_hits,
    count_hits_over_time,
    probe_matching_filter,
)
from crowdgauge.operators.history import aggregate_segment_flags
from crowdgauge.operators.parsing import filter_valid_rows, check_segment_lines
from crowdgauge.operators.rules import (
    match_rules,
    create_segment_names_df,
    explode_by_segment,
)
from crowdgauge.operators.segment_quality import get_membership_status
from crowdgauge.plans.records import load_segment_lines
from crowdgauge.sources.filter_store import FilterStore
from crowdgauge.sources.scratch import materialize, resolve_output_folder
from crowdgauge.sources.tables import read_table
from crowdgauge.sources.text import read_segment_files
from crowdgauge.sources.versioned import load, overwrite_table


def build_filters(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Build and store one Bloom filter per segment from the provider's files, and count hits after reloading.

    Equivalent to `build_filters_from_files` for files whose raw lines are already in the warehouse.
    """
    lines = read_table(spark, data_dir, "segment_lines")
    return build_filters_from_lines(
        lines, resolve_output_folder(spark, output), strict=strict
    )


def build_filters_from_files(
    spark: SparkSession, files: str | list[str], output: str, **options: Any
) -> DataFrame:
    """Read segment files as headerless, unquoted text, and pass them to `build_filters_from_lines`."""
    return build_filters_from_lines(read_segment_files(spark, files), output, **options)


def build_filters_from_lines(
    lines: DataFrame,
    output: str,
    *,
    segments: Segments = DEFAULT_SEGMENTS,
    num_bits: int | None = None,
    num_hashes: int = DEFAULT_NUM_HASHES,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Build the filters used by the id-only jobs from raw segment file lines.

    Malformed lines are quarantined in `segments`, or fail the job if `strict` is set. By default the filters have
    the standard size for the line count, and a rerun overwrites them. As a sanity check, `hits` counts how many
    of the ids 0 to `valid_lines` - 1 each reloaded filter accepts.
    """
    spark = lines.sparkSession
    valid_rows = load_segment_lines(lines, output, strict)
    # Both counts come from the stored table's file footers, so the text is scanned only once.
    total_count = load(spark, f"{output}/segments").count()
    valid_count = valid_rows.count()
    shape = FilterShape(
        num_bits or FilterShape.standard(total_count).num_bits, num_hashes, seed
    )
    filters = FilterStore(spark, output).save(
        build_segment_filters(valid_rows, "user_key", segments, shape)
    )
    hits = count_hits(spark.range(valid_count), "id", filters)
    return (
        describe_filters(filters)
        .withColumn("valid_lines", lit(valid_count).cast("bigint"))
        .join(hits, "segment", "left")
        .select("segment", "valid_lines", "members", "num_bits", "num_hashes", "hits")
        .fillna(0)
    )


def store_provider_filters(
    spark: SparkSession, data_dir: str, output: str
) -> DataFrame:
    """Build, store and reload standard-size filters from the provider's segment files."""
    return _store_standard_filters(read_table(spark, data_dir, "segment_lines"), output)


def _store_standard_filters(lines: DataFrame, output: str) -> DataFrame:
    valid_rows = filter_valid_rows(check_segment_lines(lines))
    shape = FilterShape.standard(lines.count())
    filters = build_segment_filters(valid_rows, "user_key", DEFAULT_SEGMENTS, shape)
    return FilterStore(lines.sparkSession, output).save(filters)


def store_profile_filters(
    spark: SparkSession,
    data_dir: str,
    output: str,
    segments: Segments = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Build, store and reload standard-size filters from the user profiles."""
    profiles = read_table(spark, data_dir, "user_profiles")
    shape = FilterShape.standard(profiles.count())
    return FilterStore(spark, output).save(
        build_segment_filters(profiles, "user_id", segments, shape, repeats=False)
    )


def store_rule_filters(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Build, store and reload one filter per defined segment from the user profiles, including empty segments."""
    profiles = read_table(spark, data_dir, "user_profiles")
    rules = read_table(spark, data_dir, "segment_rules")
    shape = FilterShape.fitted(profiles.count())
    members = match_rules(profiles, rules)
    segment_names = rules.select("segment")
    return FilterStore(spark, output).save(
        bloom_build.build_filters(
            members, "user_id", segment_names, shape, repeats=False
        )
    )


def save_filters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a filter for every defined segment, and return each filter's shape and member count."""
    filters = store_rule_filters(spark, data_dir, resolve_output_folder(spark, output))
    return describe_filters(filters).select("segment", *SHAPE_COLUMNS, "members")


def load_filters(
    spark: SparkSession, data_dir: str, output: str | None = None, segment: str = "male"
) -> DataFrame:
    """Load and describe a single segment's filter, building the store if it is missing.

    Fails if the store has no filter for `segment`.
    """
    folder = resolve_output_folder(spark, output)
    if not FilterStore(spark, folder).exists():
        store_rule_filters(spark, data_dir, folder)
    return describe_filters(FilterStore(spark, folder).load([segment]))


def audit_filters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Probe each defined segment's reloaded filter with actual viewers, using the user profiles as ground truth.

    Writes the metrics to `audit`, and fails on any false negative.
    """
    folder = resolve_output_folder(spark, output)
    rules, profiles, views = (
        read_table(spark, data_dir, n)
        for n in ("segment_rules", "user_profiles", "page_views")
    )
    audit = audit_rule_filters(
        store_rule_filters(spark, data_dir, folder), rules, profiles, views
    )
    return assert_no_false_negatives(overwrite_table(audit, f"{folder}/audit"))


def merge_filters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge filters cumulatively as of each segment file delivery, and compare them with a full rebuild.

    Writes per-delivery filters to `deliveries`, and merges only those into `history`. The latest snapshot is saved
    to `filters` for the streaming jobs. `hits` counts the keys across all deliveries that a merged filter accepts.
    """
    folder = resolve_output_folder(spark, output)
    lines = read_table(spark, data_dir, "segment_lines")
    line_count, dates = lines.agg(count("*"), collect_set("delivered_on")).first()
    shape = FilterShape.standard(line_count)
    segments = create_segment_names_df(spark, DEFAULT_SEGMENTS)
    segment_dates = segments.withColumn(
        "delivered_on", explode(lit(dates).cast("array<date>"))
    )
    keys = materialize(
        aggregate_segment_flags(
            filter_valid_rows(check_segment_lines(lines)), DEFAULT_SEGMENTS
        )
    )
    members = explode_by_segment(
        keys, {name: f"in_{name}" for name in DEFAULT_SEGMENTS}
    )

    delivery_filters = bloom_build.build_filters(
        members, "user_key", segment_dates, shape, repeats=False
    )
    deliveries = overwrite_table(delivery_filters, f"{folder}/deliveries")
    merged = overwrite_table(
        bloom_build.accumulate_filters(deliveries, "delivered_on", dates),
        f"{folder}/history",
    )
    if dates:
        FilterStore(spark, folder).save(
            merged.filter(col("delivered_on") == max(dates)).drop("delivered_on")
        )
    rebuilt = materialize(
        bloom_build.build_filters_as_of(
            members, "user_key", segments, shape, "delivered_on", dates
        )
    )
    hits = count_hits_over_time(
        keys.select("user_key").distinct(), "user_key", merged, "delivered_on", shape
    )
    return (
        describe_filters(rebuilt)
        .join(hits, segment_dates.columns)
        .join(bloom_build.compare_filters(merged, rebuilt), segment_dates.columns)
        .select(*segment_dates.columns, "members", "hits", "differing_bits")
    )


def merge_stored_filters(
    spark: SparkSession, output: str, others: Sequence[str]
) -> DataFrame:
    """Merge the filters stored in other output folders, such as a new delivery's, into those in `output`.

    The merge is idempotent. A filter shape mismatch fails the job and leaves
    the current version in place.
    """
    store = FilterStore(spark, output)
    filter_dfs = [
        FilterStore(spark, folder).load()
        for folder in ([output, *others] if store.exists() else others)
    ]
    return store.save(bloom_build.merge_filters(*filter_dfs))


def fold_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge the latest segment file delivery into the stored filters, and count the hits before and after.

    If the output folder has no filters yet, they are first built from the earlier deliveries. Hits are
    counted over the keys of all deliveries.
    """
    folder = resolve_output_folder(spark, output)
    lines = read_table(spark, data_dir, "segment_lines")
    is_latest = col("delivered_on") == lit(lines.agg(F.max("delivered_on")).first()[0])
    if not FilterStore(spark, folder).exists():
        _store_standard_filters(lines.filter(~is_latest), folder)
    return merge_lines_into_filters(
        lines.filter(is_latest),
        folder,
        strict=strict,
        probes=filter_valid_rows(check_segment_lines(lines)),
    )


def merge_files_into_filters(
    spark: SparkSession, files: str | list[str], filters: str, **options: Any
) -> DataFrame:
    """Read a delivery's files as headerless, unquoted text, and pass them to `merge_lines_into_filters`."""
    return merge_lines_into_filters(
        read_segment_files(spark, files), filters, **options
    )


def merge_lines_into_filters(
    lines: DataFrame,
    filters: str,
    *,
    segments: Segments = DEFAULT_SEGMENTS,
    strict: bool = False,
    probes: DataFrame | None = None,
) -> DataFrame:
    """Merge one delivery into a folder's stored filters, preserving their shape. Fails if they are missing.

    Malformed lines are quarantined in `segments`, or fail the job if `strict` is set. The merge is idempotent and
    never removes keys. For each segment, returns `delivered_keys`, how many of them were `already_accepted`, and
    `hits_before` and `hits_after` over the keys in `probes`, which defaults to the delivery's keys.
    """
    spark = lines.sparkSession
    store = FilterStore(spark, filters)
    existing_filters = store.load(list(segments))
    shape = FilterBank.of(existing_filters, list(segments)).shape
    valid_rows = load_segment_lines(lines, filters, strict)
    store.save(
        bloom_build.merge_filters(
            store.load(), build_segment_filters(valid_rows, "user_key", segments, shape)
        )
    )

    probe_results = probe_matching_filter(
        explode_by_segment(valid_rows, segments)
        .select("segment", "user_key")
        .distinct(),
        "user_key",
        existing_filters,
    )
    probe_keys = materialize(
        (valid_rows if probes is None else probes).select("user_key").distinct()
    )
    metrics = create_segment_names_df(spark, segments).select(
        "segment", shape.columns()[0]
    )
    for counts in (
        probe_results.groupBy("segment").agg(count("*"), count_if("accepted")),
        count_hits(probe_keys, "user_key", existing_filters),
        count_hits(probe_keys, "user_key", store.load(list(segments))),
    ):
        metrics = metrics.join(counts, "segment", "left")
    columns = (
        "segment",
        "num_bits",
        "delivered_keys",
        "already_accepted",
        "hits_before",
        "hits_after",
    )
    return metrics.toDF(*columns).fillna(0)


def publish_deliveries(
    lines: DataFrame, filters: str, segments: Segments = DEFAULT_SEGMENTS
) -> None:
    """Publish one version of the filters for each delivery newer than the last published one.

    Each version contains the keys whose latest lines as of that delivery match the segment, and is sized for the
    cumulative line count. Versions are immutable, so late-arriving lines for a published delivery take effect
    in the next version.
    """
    spark = lines.sparkSession
    last_published = FilterStore(spark, filters).table.notes().get("delivered_on", "")
    counts = sorted(lines.groupBy("delivered_on").count().collect())
    pending = [
        (day, total)
        for (day, _), total in zip(counts, accumulate(n for _, n in counts))
        if str(day) > last_published
    ]
    if not pending:
        return
    valid_until = lead("delivered_on").over(
        Window.partitionBy("user_key").orderBy("delivered_on")
    )
    history = materialize(
        aggregate_segment_flags(
            filter_valid_rows(check_segment_lines(lines)), segments
        ).withColumn("until", valid_until)
    )
    flags = {name: f"in_{name}" for name in segments}
    for day, line_count in pending:
        snapshot = history.filter(
            (col("delivered_on") <= day) & (isnull("until") | (col("until") > day))
        )
        new_filters = build_segment_filters(
            snapshot, "user_key", flags, FilterShape.standard(line_count), repeats=False
        )
        # Use a new FilterStore per version, since a writer deletes the older versions it wrote.
        FilterStore(spark, filters).save(new_filters, {"delivered_on": str(day)})


def rebuild_stale_filters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the filters from each key's latest delivery, since merging cannot remove former members.

    The rebuilt filters are published as the current version of `filters` only after the reloaded copy shows
    no false negatives. The previous version is left unchanged. Writes the metrics to `audit`.
    """
    folder = resolve_output_folder(spark, output)
    lines = read_table(spark, data_dir, "segment_lines")
    members = materialize(
        get_membership_status(
            filter_valid_rows(check_segment_lines(lines)), DEFAULT_SEGMENTS
        )
    )
    segment_names = create_segment_names_df(spark, DEFAULT_SEGMENTS)
    shape = FilterShape.standard(lines.count())

    store = FilterStore(spark, folder)
    rebuilt = bloom_build.build_filters(
        members.filter("is_current"), "user_key", segment_names, shape, repeats=False
    )
    staged_version = store.stage(rebuilt)
    counts = (
        probe_matching_filter(members, "user_key", store.load(version=staged_version))
        .groupBy("segment")
        .agg(
            expr("count(*) AS ever_members"),
            expr("count_if(is_current) AS current_members"),
            expr("count_if(NOT is_current) AS stale_members"),
            expr("count_if(accepted AND NOT is_current) AS stale_hits"),
            expr("count_if(is_current AND NOT accepted) AS false_negatives"),
        )
    )
    audit = assert_no_false_negatives(
        overwrite_table(
            segment_names.join(counts, "segment", "left").fillna(0), f"{folder}/audit"
        )
    )
    store.table.publish(staged_version)
    return audit


def size_list_filters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    false_positive_rate: float = 0.03,
) -> DataFrame:
    """Build one filter per audience list, sized by member count, and check it for false negatives.

    The files are sorted by `list_name`, so a predicate on that column loads only the matching list's filter.
    """
    members = (
        read_table(spark, data_dir, "audience_lists")
        .select("list_name", "user_id")
        .dropna()
    )
    sized_filters = bloom_build.build_sized_filters(
        members, "user_id", ["list_name"], false_positive_rate
    )
    filters = overwrite_table(
        sized_filters.sortWithinPartitions("list_name"),
        f"{resolve_output_folder(spark, output)}/filters",
    )
    rejected = probe_matching_filter(members, "user_id", filters).filter("NOT accepted")
    false_negative_counts = rejected.groupBy("list_name").agg(
        count_distinct("user_id").alias("false_negatives")
    )
    return (
        describe_filters(filters)
        .join(false_negative_counts, "list_name", "left")
        .select(
            "list_name",
            "members",
            "num_bits",
            "num_hashes",
            "set_bits",
            "false_negatives",
        )
        .fillna(0)
    )


def filter_saturation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report saturation, estimated cardinality and false positive rate for the stored filters and their union."""
    filters = store_profile_filters(
        spark, data_dir, resolve_output_folder(spark, output)
    ).drop("members")
    union_filter = bloom_build.merge_filters(
        filters.withColumn("segment", lit("either"))
    )
    stats = describe_filters(filters.unionByName(union_filter))
    return stats.select(
        "segment", "num_bits", "set_bits", "approx_members", "false_positive_rate"
    )


def export_portable_filters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the segment filters as plain 64-bit words using MD5 hashing, so that other systems can probe them.

    Writes `words`, partitioned by segment, with the bit count, hash count, seed and hash name on every row.
    """
    profiles = read_table(spark, data_dir, "user_profiles")
    words = bloom_build.build_portable_words(
        profiles, "user_id", DEFAULT_SEGMENTS, FilterShape.standard(profiles.count())
    )
    stored_words = overwrite_table(
        words, f"{resolve_output_folder(spark, output)}/words", col("segment")
    )
    return stored_words.select("segment", "word_idx", "word", "num_bits")
