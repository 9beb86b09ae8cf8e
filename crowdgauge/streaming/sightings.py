"""Event rows and exact per-user state for the streaming count jobs.

An event has a `user_id`, the number of `records` it represents, and one `in_<name>` flag per segment.
Invalid messages are carried in the `rejected` column, so a single query with a single checkpoint can
both count valid messages and route the rest to the reject log.

Lifetime user sets are kept in Spark's state store as a running count per user and segment. Batch cost
therefore scales with the users in the batch rather than the size of the state, and partial aggregation
before the shuffle prevents skew from very active users. A user is new if and only if their lifetime
count equals their count in the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from crowdgauge.functions.columns import sum_where
from crowdgauge.sources.messages import POSITION_COLUMNS
from crowdgauge.streaming.sinks import BatchLog

_REJECT_SCHEMA = "topic string, partition_no int, msg_offset bigint, received_at timestamp_ntz, payload string, reason string"


def with_reject_columns(checked_messages: DataFrame) -> DataFrame:
    """Add `records` and `rejected` to checked messages. Rejected rows get a null `user_id` and zero records."""
    is_valid = isnull("reason")
    return checked_messages.withColumns(
        {
            "user_id": when(is_valid, col("user_id")),
            "records": is_valid.cast("bigint"),
            "rejected": when(~is_valid, build_reject_entry(col("reason"))),
        }
    )


def build_reject_entry(reason: Column) -> Column:
    """Build a struct of the message's fields that matches the reject log schema."""
    return struct(*POSITION_COLUMNS, "received_at", "payload", reason.alias("reason"))


def get_reject_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the log of a job's rejected messages, each with its stream position and rejection reason."""
    return BatchLog(spark, f"{output}/rejected", _REJECT_SCHEMA)


def get_rejected_messages(batch: DataFrame) -> DataFrame:
    return batch.filter("rejected IS NOT NULL").select("rejected.*")


def with_user_history(
    events: DataFrame,
    segment_names: Sequence[str],
    by: Sequence[str] = (),
    remembered: Sequence[Column] = (),
    tracked: DataFrame | None = None,
) -> DataFrame:
    """Union the event stream with one history row for each user in each batch.

    History rows hold the user's lifetime record counts, `ever_<name>`, and the `remembered` aggregates.
    They are aggregated from the `tracked` stream if given, otherwise from `events`.
    """
    history = (
        (events if tracked is None else tracked)
        .filter("user_id IS NOT NULL")
        .groupBy(*by, "user_id")
        .agg(
            *[
                sum_where(f"in_{name}", "records").alias(f"ever_{name}")
                for name in segment_names
            ],
            *remembered,
        )
    )
    return events.unionByName(history, allowMissingColumns=True)


def aggregate_batch_users(
    batch: DataFrame,
    segment_names: Sequence[str],
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate a batch with history to one row per user, grouping rejects under a null `user_id`.

    Each row has `records`, the aggregates in `also` and, per segment, `records_<name>` and three flags:
    `in_<name>` (seen in this batch), `known_<name>` (seen in an earlier batch) and `new_<name>` (first seen here).
    """
    users = batch.groupBy(*by, "user_id").agg(
        F.sum("records").alias("records"),
        *[
            sum_where(f"in_{name}", "records").alias(f"records_{name}")
            for name in segment_names
        ],
        *[F.max(f"ever_{name}").alias(f"ever_{name}") for name in segment_names],
        *also,
    )
    return users.selectExpr(
        "*",
        *[f"records_{name} > 0 AS in_{name}" for name in segment_names],
        *[f"ever_{name} > records_{name} AS known_{name}" for name in segment_names],
        *[
            f"records_{name} > 0 AND ever_{name} = records_{name} AS new_{name}"
            for name in segment_names
        ],
    )
