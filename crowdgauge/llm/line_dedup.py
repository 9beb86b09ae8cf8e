"""Line-level deduplication by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only DataFrame functions.

1. Hash each line, then each n-gram of `gram` line hashes. The minimum hash in each window of n-grams is a
   fingerprint. A window spans `min_run` lines, so duplicate runs of that length always share a fingerprint.
2. Semi-join the fingerprint positions with the fingerprints that occur more than once.
3. Expand each remaining position to the windows that selected it. To avoid pairwise comparisons, group the
   windows by hash and take the minimum location as the first occurrence.
4. Merge the later occurrences into maximal runs and remove them from the texts.

With `min_run=1` every line is its own fingerprint, so even single-line duplicates are detected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from crowdgauge.functions.columns import evaluate_once, coalesce_zero
from crowdgauge.llm.corpus import (
    alias_columns,
    row_key,
    temp_column_name,
    sanitized_text,
    with_lookup_columns,
)
from crowdgauge.operators.joins import lookup_join
from crowdgauge.sources.scratch import materialize

_WHITESPACE = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame, min_run: int = 1, gram: int = 1
) -> DataFrame:
    """Remove duplicate non-blank lines from `text` and add `n_lines` and `n_lines_removed`.

    Only runs of at least `min_run` lines are removed; see `find_repeated_line_runs`.

    The first occurrence of each line is kept, and no rows are dropped. Null texts and texts without duplicate
    runs are unchanged, and a text with all its lines removed becomes empty. Null and empty texts have 0 lines.
    """

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        runs, text = lookup_row["runs"], sanitized_text()
        num_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
        return {
            "text": coalesce(_remove_line_runs(runs), "text"),
            "n_lines": when(text == "", 0).otherwise(num_newlines + 1).cast("bigint"),
            "n_lines_removed": coalesce_zero(
                aggregate(
                    runs, expr("0L"), lambda acc, run: acc + run["end"] - run["start"]
                )
            ),
        }

    return with_lookup_columns(
        docs,
        find_repeated_line_runs(docs, min_run, gram),
        row_key(),
        build_output_columns,
    )


def drop_repeated_lines(docs: DataFrame, min_run: int = 1, gram: int = 1) -> DataFrame:
    """Remove duplicate lines and drop documents that become blank, preserving the input schema.

    Documents that were already null or blank are kept. If an `n_chars` column is present, it is recomputed
    for modified texts.
    """
    deduped_col = temp_column_name()
    runs = find_repeated_line_runs(docs, min_run, gram)
    deduped = with_lookup_columns(
        docs, runs, row_key(), lambda row: {deduped_col: _remove_line_runs(row["runs"])}
    )
    # The explode blocks predicate pushdown, which would evaluate the line removal twice per text.
    deduped = deduped.withColumn(deduped_col, explode(array(deduped_col)))
    deduped = deduped.filter(isnull(deduped_col) | col(deduped_col).rlike(r"\S"))
    updates = {
        "text": coalesce(deduped_col, "text"),
        "n_chars": coalesce(length(deduped_col), "n_chars"),
    }
    return deduped.withColumns(
        {name: updates[name] for name in updates if name in docs.columns}
    ).drop(deduped_col)


def find_repeated_line_runs(
    docs: DataFrame, min_run: int = 3, gram: int = 2
) -> DataFrame:
    """Return `doc_id`, `text_tag` and `runs` of (start, end) line numbers for each document with duplicate lines.

    A line is a duplicate if it belongs to `min_run` consecutive lines that also start earlier, either in a
    document with a smaller id or in the same document. Lines are split on line feeds and trimmed before
    comparison. Blank lines neither count towards a run nor break it, and are removed only when inside one.
    Line numbers are zero-based, and `end` is exclusive.

    Rows with a null id are ignored. Rows that share an id have no order between them, so a duplicated row
    does not cause its own lines to be flagged.
    """
    if not 1 <= gram <= min_run:
        raise ValueError(
            f"A gram needs between 1 and min_run={min_run} lines, got {gram}"
        )
    positions = materialize(_winnow(_hash_lines(docs), min_run, gram))
    duplicate_fingerprints = materialize(
        positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    matches = lookup_join(
        positions, duplicate_fingerprints, ["fingerprint"], how="left_semi"
    )
    windows = materialize(
        matches.select(*row_key(), "fingerprint", inline("extensions"))
    )

    join_keys = ["fingerprint", "lines"]
    location = struct("doc_id", "start")
    window_stats = windows.groupBy(*join_keys).agg(
        F.min(location).alias("earliest"), count("*").alias("copies")
    )
    first_occurrences = materialize(window_stats.filter("copies > 1").drop("copies"))
    duplicates = lookup_join(windows, first_occurrences, join_keys, how="inner").filter(
        location > col("earliest")
    )
    return materialize(_merge_windows(duplicates))


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the `hashes` and line `numbers` of each document's non-blank lines."""
    trimmed = transform(
        split(sanitized_text(), "\n"), lambda line: btrim(line, lit(_WHITESPACE))
    )
    hashed = transform(
        trimmed,
        lambda line, i: when(
            line != "", struct(xxhash64(line).alias("hash"), i.alias("number"))
        ),
    )
    lines = docs.filter("doc_id IS NOT NULL").select(
        *alias_columns(row_key()), evaluate_once(lines=array_compact(hashed))
    )
    return lines.select(
        *row_key(), evaluate_once(hashes=col("lines.hash"), numbers=col("lines.number"))
    )


def _winnow(lines: DataFrame, min_run: int, gram: int) -> DataFrame:
    """Return one row per selected position, with its `fingerprint` and the windows that selected it (`extensions`).

    Ties go to the leftmost minimum, so the selection depends only on the window's contents.
    """
    window_size = min_run - gram + 1
    ngram_hashes = expr(
        f"transform(sequence(1, size(hashes) - {gram - 1}), i -> xxhash64(slice(hashes, i, {gram})))"
    )
    min_positions = expr(
        f"""
        transform(sequence(0, size(hashes) - {min_run}), i -> i - 1 + int(
            array_position(slice(grams, i + 1, {window_size}), array_min(slice(grams, i + 1, {window_size})))))"""
    )
    # Build the output structs before exploding to avoid copying the document's arrays into every row.
    fingerprints = expr(f"""
        transform(array_distinct(choices), position -> struct(
            grams[position] AS fingerprint,
            transform(
                filter(sequence(position - {window_size - 1}, position), i -> get(choices, i) <=> position),
                i -> struct(
                    xxhash64(slice(hashes, i + 1, {min_run})) AS lines,
                    numbers[i] AS start,
                    numbers[i + {min_run - 1}] + 1 AS end)) AS extensions))""")
    return (
        lines.filter(size("hashes") >= min_run)
        .select("*", evaluate_once(grams=ngram_hashes))
        .select("*", evaluate_once(choices=min_positions))
        .select(*row_key(), inline(fingerprints))
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping windows into maximal `runs`."""
    sorted_spans = windows.groupBy(*row_key()).agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    runs = expr(
        """
        zip_with(
            filter(spans, (span, i) -> i = 0 OR span.start > spans[i - 1].end),
            filter(spans, (span, i) -> i = size(spans) - 1 OR span.end < spans[i + 1].start),
            (opening, closing) -> struct(opening.start AS start, closing.end AS end))"""
    )
    return sorted_spans.select(*row_key(), runs.alias("runs"))


def _remove_line_runs(runs: Column) -> Column:
    """Return the text with the lines in `runs` removed, or null if `runs` is null. Linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["start"], size(lines))
        segments = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(segments), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per segment.
    return when(
        runs.isNotNull(),
        transform(array(split(sanitized_text(), "\n")), join_remaining_lines)[0],
    )
