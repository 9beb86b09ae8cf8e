"""Queries that run each operator with its production parameters on the full corpus in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    to_json,
)

from crowdgauge.llm.corpus import read_corpus_table, sanitized_text
from crowdgauge.llm.decontamination import flag_contamination
from crowdgauge.llm.exact_dedup import exact_duplicates
from crowdgauge.llm.language_id import fit_language_model, identify_languages
from crowdgauge.llm.line_dedup import remove_repeated_lines
from crowdgauge.llm.mixing import mix_sources, word_count
from crowdgauge.llm.near_dedup import mark_near_duplicates
from crowdgauge.llm.secret_scan import KINDS, scan_secrets, format_spans
from crowdgauge.llm.substring_dedup import remove_repeated_passages
from crowdgauge.llm.token_counts import PrefixCounter, count_tokens
from crowdgauge.llm.toxicity import (
    DEFAULT_THRESHOLD,
    fit_toxicity_model,
    score_toxicity,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count, and best-covered item with its tile count.

    `item_ids` and `coverages` list all matched items as JSON arrays, highest coverage first.
    """
    flagged = flag_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    best_match = get("leaks", 0)
    return flagged.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("bigint").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        coalesce(best_match["coverage"], lit(0.0)).alias("coverage"),
        coalesce(array_size(best_match["tiles"]), lit(0))
        .cast("bigint")
        .alias("n_tiles"),
        to_json(col("leaks.item_id")).alias("item_ids"),
        to_json(col("leaks.coverage")).alias("coverages"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _fold_id(4) == 2)
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the context window, and where to truncate it.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    counter = PrefixCounter(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return count_tokens(
        read_corpus_table(spark, data_dir), counter, CONTEXT_TOKENS
    ).select(
        "doc_id",
        octet_length(sanitized_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "fit_chars",
        "fit_tokens",
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity labels, excluding the 20% held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(_fold_id(5) != 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at both 0.5 and its language's calibrated threshold."""
    docs = read_corpus_table(spark, data_dir)
    return score_toxicity(
        docs, fit_toxicity_model(docs, training_labels(spark, data_dir))
    ).select(
        "doc_id",
        (_fold_id(5) == 0).alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines removed from each document and a digest of the remaining text."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_lines_removed",
        sha2(sanitized_text(), 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, plus all spans, including encoded secrets.

    Spans cover the whole match, so an assignment's span starts at its keyword.
    """
    scanned = scan_secrets(read_corpus_table(spark, data_dir), whole_match=True)
    plaintext_secrets = F.filter("secrets", lambda secret: size(secret["layers"]) == 0)

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scanned.select(
        "doc_id",
        *map(count_secrets, KINDS),
        sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(plaintext_secrets)).cast("bigint").alias("n_decoded"),
        "fully_decoded",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words 50-word passage deduplication removes per document and a digest of the remaining words."""
    normalized_text = btrim(regexp_replace(sanitized_text(), r"\s(?:\s+|(?<! ))", " "))
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return mark_near_duplicates(read_corpus_table(spark, data_dir)).select(
        "doc_id", "class_id", "kept"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member is kept."""
    return exact_duplicates(read_corpus_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mix the size of the corpus, with one full document row per sample."""
    docs = read_corpus_table(spark, data_dir).withColumn("n_tokens", word_count())
    return mix_sources(docs, tokens=col("n_tokens"))


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
