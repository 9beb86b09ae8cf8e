"""Deterministic, size-bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, min_by, octet_length, pmod, xxhash64

from crowdgauge.llm.corpus import sanitized_text
from crowdgauge.sources.constants import constant_table


def text_sample_key() -> Column:
    """Hash the text to a pseudo-random sampling key. Duplicate texts get the same key."""
    return xxhash64(sanitized_text())


def balanced_sample(
    df: DataFrame, texts_per_label: int, bytes_per_label: int
) -> DataFrame:
    """Sample distinct, untruncated (`label`, `text`) rows within both per-label limits, with their hash as `draw`.

    Texts are hashed into `texts_per_label` buckets and the minimum hash in each is selected. This needs no counts
    or distributed sort, is unaffected by label skew and duplicates, and retains nearly all texts of a rare label.
    Only the candidates' hashes and sizes are collected to the driver; the caller must bound the number of labels.
    """
    hashed = df.select(
        "label", sanitized_text().alias("text"), text_sample_key().alias("draw")
    )
    candidates = (
        hashed.filter(octet_length("text") <= bytes_per_label)
        .groupBy("label", pmod("draw", lit(texts_per_label)).alias("slot"))
        .agg(
            F.min("draw").alias("draw"),
            min_by(octet_length("text"), "draw").alias("size"),
        )
    )
    selected, bytes_used = [], {}
    for label, _, sample_key, size in sorted(candidates.collect()):
        if bytes_used.get(label, 0) + size <= bytes_per_label:
            bytes_used[label] = bytes_used.get(label, 0) + size
            selected.append((label, sample_key))
    keys = constant_table(
        df.sparkSession, selected, hashed.select("label", "draw").schema
    )
    return hashed.join(broadcast(keys), keys.columns, "left_semi").distinct()
