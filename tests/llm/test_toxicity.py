"""Tests for toxicity classification. The "toxic" terms are made-up nonsense words."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from crowdgauge.llm import queries, toxicity
from crowdgauge.llm.text_cnn import NetworkConfig, ConvolutionalNetwork
from crowdgauge.llm.toxicity import (
    ToxicityModel,
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from crowdgauge.sources.constants import constant_table
from tests.llm.corpora import (
    create_documents_df,
    read_sample_rows,
    get_sample_data_dir,
    collect_by_doc_id,
    generate_text,
)
from tests.warehouse import collect_sorted_tuples


def train_classifier(toxic_phrases, clean_phrases):
    """Train a network on random texts that each contain one of the given phrases."""
    rng, config = Random(1), NetworkConfig()
    phrases = [
        rng.choice(toxic_phrases if i % 2 else clean_phrases) for i in range(600)
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(30))} {phrase} {generate_text(rng, 9)}"
        for phrase in phrases
    ]
    network = ConvolutionalNetwork(config)
    network.fit(config.encode(pa.array(texts)), np.arange(600) % 2 == 1)
    return network


def predict_labels(network, *texts):
    return (network.probabilities(pa.array(texts)) >= 0.5).tolist()


def test_gradients_match_finite_differences():
    config = NetworkConfig(table_bits=6, filters=2)
    network = ConvolutionalNetwork(config)
    labels = np.array([True, False])
    network.table = np.random.default_rng(1).normal(0, 0.5, network.table.shape)
    texts = pa.array(["one two three four five", "six seven eight"])
    dense_gradients, row_indices, row_gradients = network.gradients(
        config.encode(texts), labels
    )
    embedding_gradient = np.zeros_like(network.table)
    np.add.at(embedding_gradient, row_indices, row_gradients)

    def compute_perturbed_loss(parameter, index, delta):
        parameter[index] += delta
        scores = network.probabilities(texts)
        parameter[index] -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    parameters = [
        network.output,
        network.intercept,
        network.biases,
        *network.kernels,
        network.table,
    ]
    for parameter, gradient in zip(
        parameters, [*dense_gradients, embedding_gradient], strict=True
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        numerical_gradient = (
            compute_perturbed_loss(parameter, index, 2**-16)
            - compute_perturbed_loss(parameter, index, -(2**-16))
        ) / 2**-15
        assert gradient[index] == pytest.approx(numerical_gradient, rel=0.005)


def test_detects_toxic_stem_in_unseen_word_forms_and_long_texts():
    network = train_classifier(
        [f"grumblex{suffix}" for suffix in ("", "ed", "ing", "er")], ["fine", "good"]
    )
    long_text = generate_text(Random(2), 40_000)
    assert predict_labels(
        network, "GRUMBLEXISH!", f"{long_text} grumblex", long_text, ""
    ) == [True, True, False, False]


def test_wide_filters_learn_word_order():
    network = train_classifier(["snarg wuffle"], ["wuffle snarg", "snarg", "wuffle"])
    assert predict_labels(
        network, "badoki snarg wuffle lume", "badoki wuffle snarg lume"
    ) == [True, False]


def test_calibrates_threshold_per_language(spark):
    def make_scored_rows(lang, clean_score, toxic_score, count=20, fitted=False):
        return [
            (lang, False, clean_score, fitted),
            (lang, True, toxic_score, fitted),
        ] * count

    rows = [
        *make_scored_rows("timid", 0.05, 0.31),
        *make_scored_rows("timid", 0.4, 0.99, count=500, fitted=True),
        *make_scored_rows("jumpy", 0.71, 1.0),
        *make_scored_rows("plain", 0.1, 0.9),
        *make_scored_rows("rare", 0.05, 0.3, count=3),
        *make_scored_rows(None, 0.05, 0.3),
    ]
    scored_df = constant_table(
        spark, rows, "lang string, label boolean, score double, fitted boolean"
    )
    assert collect_sorted_tuples(calibrate_thresholds(scored_df, 10)) == [
        ("jumpy", 0.72),
        ("plain", 0.5),
        ("timid", 0.3),
    ]


def test_calibration_uses_all_labels_for_rare_languages(spark):
    rng = Random(1)
    cases = [
        (lang, toxic)
        for lang, count in [("en", 30), ("de", 10), ("fr", 9)]
        for toxic in [0, 1] * count
    ]
    rows = [
        (i, generate_text(rng, 20) + " grumblex" * toxic, lang, toxic)
        for i, (lang, toxic) in enumerate(cases)
    ]
    docs = constant_table(
        spark, rows, "doc_id bigint, text string, lang string, toxic int"
    )
    model = fit_toxicity_model(docs, docs.select("doc_id", "toxic"))
    assert collect_sorted_tuples(model.thresholds.select("lang")) == [("de",), ("en",)]


def test_out_of_fold_scores_have_no_training_leakage(monkeypatch):
    config = NetworkConfig(table_bits=6)
    texts = config.encode(pa.array([f"text {sample_key}" for sample_key in range(12)]))
    examples = [
        (0, True, texts[0]),
        *[
            (sample_key, sample_key % 2 == 1, text)
            for sample_key, text in enumerate(texts)
        ],
    ]

    def flag_training_texts(network, texts):
        return np.array(
            [
                float(any(text is training_text for training_text in network.seen))
                for text in texts
            ]
        )

    monkeypatch.setattr(
        ConvolutionalNetwork,
        "fit",
        lambda network, texts, _: setattr(network, "seen", texts),
    )
    monkeypatch.setattr(
        ConvolutionalNetwork, "encoded_probabilities", flag_training_texts
    )
    assert sorted(toxicity._out_of_fold_scores(examples, config)) == [
        (sample_key, 0.0) for sample_key in range(12)
    ]


def test_language_affects_threshold_but_not_score(spark):
    thresholds_df = constant_table(
        spark, [("strict", 0.0)], "lang string, threshold double"
    )
    model = ToxicityModel(ConvolutionalNetwork(NetworkConfig()), thresholds_df)
    docs = create_documents_df(spark, ["same"] * 3).selectExpr(
        "*", "array('strict', 'other', NULL)[doc_id] AS lang"
    )
    assert len(set(collect_by_doc_id(score_toxicity(docs, model), "score"))) == 1
    assert collect_by_doc_id(drop_toxic(docs, model), "doc_id") == [1, 2]


def test_keeps_all_documents_when_trained_without_toxic_examples(spark):
    docs = create_documents_df(spark, ["a", "b", None]).selectExpr("*", "'en' AS lang")
    assert (
        drop_toxic(
            docs, fit_toxicity_model(docs, docs.selectExpr("doc_id", "0 AS toxic"))
        ).count()
        == 3
    )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(spark, tmp_path):
    true_labels = {row["doc_id"]: row["toxic"] for row in read_sample_rows("labels")}
    rows = collect_by_doc_id(
        queries.toxicity_scores(spark, get_sample_data_dir()),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    held_out_results = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in true_labels
    ]
    assert (
        np.mean([label == predicted for label, predicted in held_out_results]) >= 0.95
    )
    assert np.mean([predicted for label, predicted in held_out_results if label]) >= 0.6

    labels_df, docs = (
        spark.read.parquet(f"{get_sample_data_dir()}/{name}.parquet")
        for name in ("labels", "documents")
    )
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs.selectExpr("doc_id", "text", "'xx' AS lang").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        collect_by_doc_id(
            queries.toxicity_scores(spark, str(tmp_path)),
            "doc_id",
            "held_out",
            "score",
            "predicted",
        )
        == rows
    )
