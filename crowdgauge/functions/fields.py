"""Parsing and formatting of delimited lines. The formats use no quoting, escaping or trimming."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    replace,
    rtrim,
    split,
    substring,
    substring_index,
    try_make_timestamp_ntz,
    when,
)

from crowdgauge.functions.columns import ColumnOrName, as_column

# Wire formats: "asset;user;age band;gender;time" for views, "user,age band,gender" for segments.
VIEW_SEPARATOR = ";"
SEGMENT_SEPARATOR = ","
WIRE_TIME_FORMAT = "yyyyMMdd HHmmss"

# Anchor with "\z" because "$" would accept a trailing newline.
_INTEGER = r"\A[+-]?[0-9]+\z"
_CANONICAL_INTEGER = r"\A(0|-?[1-9][0-9]*)\z"
_WIRE_TIME = r"\A(?!0000)[0-9]{8} ([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"


def split_fields(line: ColumnOrName, separator: str, num_fields: int) -> Column:
    """Split a line into its first `num_fields` fields and the remainder. Trailing empty fields are dropped."""
    return split(rtrim(line, lit(separator)), re.escape(separator), num_fields + 1)


def join_fields(separator: str, *fields: ColumnOrName) -> Column:
    """Join fields into a delimited line, writing nulls as empty fields."""
    return concat_ws(
        separator, *[coalesce(as_column(f).cast("string"), lit("")) for f in fields]
    )


def contains_delimiter(separator: str, *fields: ColumnOrName) -> Column:
    """Check whether any field contains the separator or a line break, and so would not round-trip."""
    return concat_ws("", *fields).rlike(f"[{re.escape(separator)}\\r\\n]")


def is_integer(text: ColumnOrName) -> Column:
    """Check whether the text is an optionally signed sequence of ASCII digits, of any length."""
    return as_column(text).rlike(_INTEGER)


def is_canonical_integer(text: ColumnOrName) -> Column:
    """Check whether the text is an integer in canonical form: no plus sign or leading zeros."""
    return as_column(text).rlike(_CANONICAL_INTEGER)


def to_user_id(text: ColumnOrName) -> Column:
    """Parse the text as a bigint, returning null if invalid. A plain cast would also accept padded text."""
    return when(is_integer(text), as_column(text).try_cast("bigint"))


def parse_wire_time(text: ColumnOrName) -> Column:
    """Parse text like "20250210 231502" as a `timestamp_ntz`, returning null if invalid."""
    parsed = try_make_timestamp_ntz(
        *[
            substring(text, field_match.start() + 1, len(field_match.group())).cast(
                "int"
            )
            for field_match in re.finditer(r"(\w)\1+", WIRE_TIME_FORMAT)
        ]
    )
    return when(as_column(text).rlike(_WIRE_TIME), parsed)


def format_wire_time(timestamp: ColumnOrName) -> Column:
    """Format a `timestamp_ntz` as text like "20250210 231502".

    `date_format` converts through the session time zone, which would shift timestamps that fall in a
    daylight saving gap.
    """
    iso_seconds = substring_index(as_column(timestamp).cast("string"), ".", 1)
    return replace(replace(iso_seconds, lit("-")), lit(":"))
