"""Fixed-length reporting periods, indexed so that gaps and trailing windows reduce to integer arithmetic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, timestamp_seconds, trunc, unix_micros

from crowdgauge.functions.columns import ColumnOrName, as_column

# A Monday that precedes all data, so weeks start on Mondays and no period index is negative.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


@dataclass(frozen=True)
class Grain:
    """A period length. Unlike `date_trunc`, it never applies a time zone conversion to a `timestamp_ntz`."""

    seconds: int

    def number(self, timestamp: ColumnOrName) -> Column:
        """Return the index of the period containing the timestamp. Consecutive periods differ by one."""
        elapsed_seconds = (
            as_column(timestamp).cast("timestamp_ntz") - expr(_ORIGIN)
        ).cast("bigint")
        return F.floor(elapsed_seconds / self.seconds)

    def start(self, period_index: ColumnOrName) -> Column:
        """Return the start of the given period as a `timestamp_ntz`."""
        return expr(_ORIGIN) + expr(f"INTERVAL '{self.seconds}' SECOND") * as_column(
            period_index
        )

    def start_date(self, period_index: ColumnOrName) -> Column:
        return self.start(period_index).cast("date")

    def floor(self, timestamp: ColumnOrName) -> Column:
        """Truncate the timestamp to the start of its period."""
        return self.start(self.number(timestamp))


SECOND = Grain(1)
MINUTE = Grain(60)
HOUR = Grain(3600)
DAY = Grain(86400)
WEEK = Grain(7 * 86400)

GRAINS = {"second": SECOND, "minute": MINUTE, "hour": HOUR, "day": DAY, "week": WEEK}


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return trunc(as_column(timestamp).cast("date"), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(as_column(timestamp).cast("date"), "month")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz`, regardless of the session time zone."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)


def from_utc_ntz(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a UTC `timestamp_ntz` to the `timestamp` type that watermarks require, truncated to seconds."""
    return timestamp_seconds((as_column(timestamp_ntz) - expr(_EPOCH)).cast("bigint"))
