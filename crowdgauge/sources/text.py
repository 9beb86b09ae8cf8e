"""Reader for headerless, unquoted text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from crowdgauge.functions.periods import to_utc_ntz


def read_segment_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read segment files into the `segment_lines` schema.

    Files are read as plain text because a CSV reader would interpret quotes. The delivery date is parsed
    from the file name, as in `segments-20241202-0.csv`, falling back to the file's modification date.
    """
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    date_from_name = regexp_replace(
        file_name, r"^(?:.*\D)?(\d{4})(\d\d)(\d\d)(?:\D.*)?$", "$1-$2-$3"
    )
    delivered_on = coalesce(
        when(date_from_name != file_name, date_from_name.try_cast("date")),
        to_utc_ntz("_metadata.file_modification_time").cast("date"),
    )
    return spark.read.text(paths).select(
        file_name.alias("file_name"),
        delivered_on.alias("delivered_on"),
        col("value").alias("line"),
    )
