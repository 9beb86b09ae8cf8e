"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds.

Scores depend only on the text. The language determines only the rejection threshold, because the model is
less confident on languages that are underrepresented in the training data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    try_divide,
)

from crowdgauge.functions.columns import sum_where
from crowdgauge.llm.corpus import temp_column_name, with_lookup_columns
from crowdgauge.llm.sampling import balanced_sample, text_sample_key
from crowdgauge.llm.tasks import apply_text_udf, iter_sliced_batches
from crowdgauge.llm.text_cnn import NetworkConfig, ConvolutionalNetwork
from crowdgauge.operators.joins import lookup_join, measure_table_bytes
from crowdgauge.sources.constants import constant_table
from crowdgauge.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5

# Candidate thresholds are multiples of 1 / _SCORE_BINS.
_SCORE_BINS = 50

# Cross-validation folds for calibration. Each fold is scored by a network trained on the others.
_FOLDS = 5

_FETCH_BYTES = 2**22

# A training example: (sample key from the `draw` column, label, encoded text).
Example = tuple[int, bool, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and a materialized table with the `threshold` for each calibrated `lang`."""

    network: ConvolutionalNetwork
    thresholds: DataFrame


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    max_fit_texts: int = 16_000,
    max_fit_bytes: int = 2**25,
    min_examples: int = 10,
) -> ToxicityModel:
    """Train a model on the `docs` (`doc_id`, `text`, `lang`) that have a 0/1 label in `labels` (`doc_id`, `toxic`).

    The network is trained on a sample of at most `max_fit_texts` distinct, untruncated texts and `max_fit_bytes`,
    with half of each limit per class. Thresholds are calibrated on all labeled documents, each scored by a network
    not trained on its text. Languages with fewer than `min_examples` of either class keep the default threshold.

    Null labels and ids are ignored. A document with multiple labels is toxic if any of them is. With fewer than
    two classes present, every text gets the same score, which is below 0.5 unless all examples are toxic.
    """
    doc_labels_df = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(boolean(toxic)) AS label"))
    )
    labeled_df = lookup_join(
        docs.select("doc_id", "text", "lang"),
        materialize(doc_labels_df),
        ["doc_id"],
        how="inner",
    )
    sample_df = materialize(
        balanced_sample(labeled_df, max_fit_texts // 2, max_fit_bytes // 2)
    )
    examples = _fetch_examples(sample_df, config)
    out_of_fold_df = constant_table(
        docs.sparkSession,
        _out_of_fold_scores(examples, config),
        "draw bigint, score double",
    )
    network = _fit_network(examples, config)

    scored_df = labeled_df.withColumn("draw", text_sample_key()).join(
        broadcast(out_of_fold_df), "draw", "left"
    )
    score = coalesce("score", _score_column(docs, network))
    scored_df = scored_df.select(
        "lang", "label", lit(False).alias("fitted"), score.alias("score")
    )
    return ToxicityModel(
        network, materialize(calibrate_thresholds(scored_df, min_examples))
    )


def calibrate_thresholds(scored_df: DataFrame, min_examples: int) -> DataFrame:
    """Return the `threshold` that minimizes misclassifications for each language.

    Expects `lang`, `label`, `score` and `fitted` columns. Error rates are measured on held-out rows (`fitted` is
    false) and weighted by class frequency across all rows. Ties go to the threshold closest to the default.
    Null languages and languages with fewer than `min_examples` held-out rows of either class are omitted.
    """
    score_bin = least(floor(col("score") * _SCORE_BINS), lit(_SCORE_BINS - 1)).alias(
        "bin"
    )
    histogram_df = (
        scored_df.filter("lang IS NOT NULL")
        .groupBy("lang", "label", score_bin)
        .agg(count("*").alias("rows"), count_if(~col("fitted")).alias("unfitted"))
    )
    is_misclassified = (col("bin") >= col("cut")) != col("label")
    error_rate = try_divide(sum_where(is_misclassified, "unfitted"), F.sum("unfitted"))
    class_errors_df = (
        histogram_df.withColumn("cut", explode(sequence(lit(1), lit(_SCORE_BINS - 1))))
        .groupBy("lang", "label", "cut")
        .agg(
            F.sum("unfitted").alias("examples"),
            (error_rate * F.sum("rows")).alias("errors"),
        )
    )
    by_threshold = class_errors_df.filter(
        col("examples") >= max(min_examples, 1)
    ).groupBy("lang", "cut")
    candidates_df = by_threshold.agg(
        F.sum("errors").alias("errors"), count("*").alias("labels")
    ).filter("labels = 2")
    threshold = col("cut") / _SCORE_BINS
    sort_key = struct("errors", F.abs(threshold - DEFAULT_THRESHOLD), "cut")
    return candidates_df.groupBy("lang").agg(
        min_by(threshold, sort_key).alias("threshold")
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1), the `threshold` for the document's `lang`, and `rejected` (`score >= threshold`).

    Null text is scored as an empty string. Null or uncalibrated languages use the default threshold of 0.5.
    """
    scored_df = _with_threshold(docs, model, "threshold").withColumn(
        "score", _score_column(docs, model.network)
    )
    return scored_df.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` would reject, preserving the input schema."""
    threshold_col = temp_column_name()
    return (
        _with_threshold(docs, model, threshold_col)
        .filter(_score_column(docs, model.network) < col(threshold_col))
        .drop(threshold_col)
    )


def _fetch_examples(sample_df: DataFrame, config: NetworkConfig) -> list[Example]:
    """Collect and encode a bounded sample in chunks, so the driver only holds the full sample in encoded form."""
    examples = []
    n_chunks = measure_table_bytes(sample_df) // _FETCH_BYTES + 1
    for chunk_index in range(n_chunks):
        for batch in iter_sliced_batches(
            sample_df.filter(pmod("draw", lit(n_chunks)) == chunk_index)
            .toArrow()
            .to_batches()
        ):
            examples += zip(
                batch["draw"].to_pylist(),
                batch["label"].to_pylist(),
                config.encode(batch["text"]),
            )
    return sorted(examples, key=lambda example: example[:2])


def _fit_network(
    examples: list[Example], config: NetworkConfig
) -> ConvolutionalNetwork:
    network = ConvolutionalNetwork(config)
    network.fit(
        [text for _, _, text in examples],
        np.array([label for _, label, _ in examples], bool),
    )
    return network


def _out_of_fold_scores(
    examples: list[Example], config: NetworkConfig
) -> list[tuple[int, float]]:
    """Return (sample key, out-of-fold score) pairs, with folds stratified by label."""
    # Deduplicate by sample key so that a text with both labels cannot leak across folds.
    examples_by_key = {key: (label, text) for key, label, text in examples}
    sample_keys = sorted(
        examples_by_key, key=lambda key: (examples_by_key[key][0], key)
    )
    scores = []
    for fold in range(min(_FOLDS, len(sample_keys))):
        held_out = {key: examples_by_key[key][1] for key in sample_keys[fold::_FOLDS]}
        network = _fit_network(
            [example for example in examples if example[0] not in held_out], config
        )
        scores += zip(
            held_out, network.encoded_probabilities(list(held_out.values())).tolist()
        )
    return scores


def _score_column(docs: DataFrame, network: ConvolutionalNetwork) -> Column:
    return apply_text_udf(docs.sparkSession, network.probabilities, pa.float64())


def _with_threshold(
    docs: DataFrame, model: ToxicityModel, output_col: str
) -> DataFrame:
    def build_columns(match: Column) -> dict[str, Column]:
        return {output_col: coalesce(match["threshold"], lit(DEFAULT_THRESHOLD))}

    return with_lookup_columns(
        docs, model.thresholds, {"lang": col("lang")}, build_columns
    )
