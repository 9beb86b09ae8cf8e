import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from crowdgauge.llm import queries
from crowdgauge.llm.language_id import (
    Landmarks,
    LanguageModel,
    NgramFeaturizer,
    fit_language_model,
    identify_languages,
)
from crowdgauge.llm.sampling import balanced_sample
from crowdgauge.sources.constants import constant_table
from tests.llm.corpora import (
    create_documents_df,
    read_sample_rows,
    get_sample_data_dir,
    collect_by_doc_id,
    generate_text,
)
from tests.warehouse import collect_sorted_tuples

SYLLABLES = {
    "north": "ka ki tu sa lä ön en ta",
    "south": "la lo ci ón ta en de ra",
    "east": "ка ни то ва ль ое",
}


def create_labelled_documents(spark, seed, num_words, **counts_by_lang):
    random = Random(seed)
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    rows = [
        (i, generate_text(random, num_words, syllables=SYLLABLES[lang]), lang)
        for i, lang in enumerate(langs)
    ]
    return constant_table(spark, rows, "doc_id bigint, text string, lang string")


def test_kernel_is_ngram_cosine_similarity_and_weights_match_kernel_expansion():
    def get_ngrams(text):
        return {
            text[start : start + length]
            for length in range(1, 5)
            for start in range(len(text) - length + 1)
        }

    texts = pa.array(["The cat, the hat!", "that  CAT", "über 42"])
    featurizer = NgramFeaturizer(bits=20)
    ngram_sets = list(map(get_ngrams, [" the cat the hat ", " that cat ", " über "]))
    basis = Landmarks(featurizer, featurizer.bit_rows(texts))
    kernel = basis.kernel(basis.rows)
    assert kernel == pytest.approx(
        np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets]
                for a in ngram_sets
            ]
        )
    )

    coefficients = np.array([[1.0, -2], [0.5, 0], [3, 1]])
    model = LanguageModel(featurizer, ("a", "b"), basis.combine(coefficients))
    assert model.responses(texts) == pytest.approx(kernel @ coefficients, abs=1e-5)


def test_classifies_short_unseen_texts_despite_class_imbalance(spark):
    model = fit_language_model(
        create_labelled_documents(spark, 1, 30, north=900, south=60, east=5),
        landmarks=60,
        max_fit_texts=300,
    )
    predictions_df = identify_languages(
        create_labelled_documents(spark, 2, 4, north=100, south=100, east=100), model
    )
    assert (
        predictions_df.filter("lang = lang_pred AND score BETWEEN 0 AND 1").count()
        >= 297
    )

    texts = [None, "", "12 + 3 😀", "\u0301", "1 " * 100_000 + "канито"]
    *undetermined, (long_text_lang, _) = collect_by_doc_id(
        identify_languages(create_documents_df(spark, texts), model),
        "lang_pred",
        "score",
    )
    assert undetermined == [("und", 0.0)] * 4 and long_text_lang == "east"


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = create_documents_df(spark, ["some words"]).selectExpr(
        "*", "string(NULL) AS lang"
    )
    assert collect_by_doc_id(
        identify_languages(docs_df, fit_language_model(docs_df)), "lang_pred"
    ) == ["und"]


def test_balanced_sample_respects_limits_and_is_independent_of_partitioning(spark):
    df = spark.range(9000).selectExpr(
        "id % 100 = 0 AS label", "if(id % 3 = 1, 'copy', string(id + 10000)) AS text"
    )
    sample = collect_sorted_tuples(balanced_sample(df, 200, 10**6))
    assert sample == collect_sorted_tuples(
        balanced_sample(df.repartition(7), 200, 10**6)
    )
    assert (
        sum(not label for label, *_ in sample) == 200
        and len(sample) == len(set(sample)) > 240
    )
    assert balanced_sample(df, 200, 50).count() == 20


def test_query_is_accurate_on_held_out_documents_without_label_leakage(spark, tmp_path):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows()}
    rows = collect_sorted_tuples(
        queries.predicted_languages(spark, get_sample_data_dir())
    )
    assert [held_out for _, held_out, *_ in rows] == [
        zlib.crc32(str(i).encode()) % 4 == 2 for i in sorted(labels)
    ]
    assert (
        np.mean(
            [labels[doc_id] == lang for doc_id, held_out, lang, _ in rows if held_out]
        )
        > 0.99
    )

    docs_df = spark.read.parquet(f"{get_sample_data_dir()}/documents.parquet")
    mislabelled_df = docs_df.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_sorted_tuples(queries.predicted_languages(spark, str(tmp_path))) == rows
    )
