"""Parse raw lines into typed rows and serialize rows back to lines.

Every `check_` and `encode_` function keeps all rows and adds a `reason` column, which is null for valid rows
and holds the rejection reason otherwise. The calling job decides how to handle invalid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    concat,
    get,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from crowdgauge.functions import fields
from crowdgauge.functions.columns import evaluate_once
from crowdgauge.functions.fields import SEGMENT_SEPARATOR, VIEW_SEPARATOR


def check_views(messages: DataFrame) -> DataFrame:
    """Parse `asset_id`, `user_key`, `user_id`, `age_band`, `gender` and `ts_raw` from the payload.

    The timestamp is optional; the other four payload fields are required.
    """
    field_names = ("asset_id", "user_key", "age_band", "gender", "ts_raw")
    return _check_payload(
        _split(messages, "payload", VIEW_SEPARATOR, field_names), last_required="gender"
    )


def check_view_ids(messages: DataFrame) -> DataFrame:
    """Add the raw `user_key`, used to probe Bloom filters, and the `user_id` parsed from it."""
    split_df = _split(messages, "payload", VIEW_SEPARATOR, ("asset_id", "user_key"))
    return _check_payload(split_df, last_required="user_key")


def check_segment_lines(lines: DataFrame) -> DataFrame:
    """Parse `user_key`, `age_band` and `gender` from `line`. Any string is a valid key."""
    split_df = _split(
        lines, "line", SEGMENT_SEPARATOR, ("user_key", "age_band", "gender")
    )
    return split_df.withColumn("reason", when(isnull("gender"), "too_few_fields"))


def encode_views(views: DataFrame) -> DataFrame:
    """Add a `line` column with each view serialized in the wire format."""
    timestamp = fields.format_wire_time("viewed_at")
    line = fields.join_fields(
        VIEW_SEPARATOR, "asset_id", "user_id", "age_band", "gender", timestamp
    )
    reason = when(isnull("user_id"), "no_user").when(
        fields.contains_delimiter(VIEW_SEPARATOR, "age_band", "gender"),
        "separator_in_field",
    )
    return views.withColumns({"line": line, "reason": reason})


def encode_segments(profiles: DataFrame) -> DataFrame:
    """Add a `line` column with each user serialized in the segment file format."""
    line = fields.join_fields(SEGMENT_SEPARATOR, "user_id", "age_band", "gender")
    reason = when(
        fields.contains_delimiter(SEGMENT_SEPARATOR, "age_band", "gender"),
        "separator_in_field",
    )
    return profiles.withColumns({"line": line, "reason": reason})


def filter_valid_rows(checked_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid rows. Invalid rows are dropped, or fail the job in `strict` mode."""
    return (
        fail_on_rejects(checked_df) if strict else checked_df.filter("reason IS NULL")
    ).drop("reason")


def rejected(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter("reason IS NOT NULL")


def fail_on_rejects(checked_df: DataFrame) -> DataFrame:
    """Add a lazy assertion that fails the job on the first invalid row and includes that row in the error."""
    message = concat(
        lit("Malformed input in strict mode: "), to_json(struct(*checked_df.columns))
    )
    return checked_df.filter(isnull(assert_true(isnull("reason"), message)))


def _split(
    df: DataFrame, column: str, separator: str, field_names: tuple[str, ...]
) -> DataFrame:
    split_df = df.select(
        "*",
        evaluate_once(_fields=fields.split_fields(column, separator, len(field_names))),
    )
    return split_df.select(
        *df.columns,
        *[get("_fields", index).alias(name) for index, name in enumerate(field_names)],
    )


def _check_payload(split_df: DataFrame, last_required: str) -> DataFrame:
    parsed_df = split_df.select(
        "*", evaluate_once(user_id=fields.to_user_id("user_key"))
    )
    return parsed_df.withColumn("reason", _payload_reject_reason(last_required))


def _payload_reject_reason(last_required: str) -> Column:
    invalid_id_reason = when(
        fields.is_integer("user_key"), "user_id_overflow"
    ).otherwise("bad_user_id")
    return (
        when(isnull("payload"), "null_payload")
        .when(isnull(last_required), "too_few_fields")
        .when(isnull("user_id"), invalid_id_reason)
    )
