import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from crowdgauge.llm import queries
from crowdgauge.llm.mixing import MixTarget, mix_sources, compute_source_weights
from crowdgauge.sources.constants import constant_table
from tests.llm.corpora import read_sample_rows, get_sample_data_dir
from tests.warehouse import get_query_plan, collect_dicts, collect_sorted_tuples

TOKENS_BY_SOURCE = {"hot": 9_000_000, "warm": 900_000, None: 90_000, "tiny": 10_000}


def compute_weights(spark, target, tokens_by_source=TOKENS_BY_SOURCE):
    sizes_df = constant_table(
        spark, [*tokens_by_source.items(), ("empty", 0)], "source string, tokens bigint"
    )
    return collect_dicts(compute_source_weights(sizes_df, target))


def normalized_entropy(rows):
    return -sum(row["weight"] * math.log(row["weight"]) for row in rows) / math.log(
        len(rows)
    )


def test_exponent_achieves_target_entropy(spark):
    rows = compute_weights(spark, MixTarget(entropy=0.8, max_epochs=1000))
    raw_weights = {
        source: tokens ** rows[0]["exponent"]
        for source, tokens in TOKENS_BY_SOURCE.items()
    }
    assert normalized_entropy(rows) == pytest.approx(0.8, abs=1e-8)
    assert {
        row["source"]: row["weight"] * sum(raw_weights.values()) for row in rows
    } == pytest.approx(raw_weights)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    rows = compute_weights(spark, MixTarget(entropy=0.8, max_epochs=6, size=2))
    assert max(row["budget"] / row["tokens"] for row in rows) == 6
    assert normalized_entropy(rows) < 0.8
    assert sum(row["budget"] for row in rows) == pytest.approx(
        2 * sum(TOKENS_BY_SOURCE.values()), abs=2
    )


def test_source_weights_boundary_cases(spark):
    assert {
        row["weight"]
        for row in compute_weights(spark, MixTarget(entropy=1, max_epochs=1000))
    } == {0.25}
    assert all(
        row["budget"] == row["tokens"]
        for row in compute_weights(spark, MixTarget(entropy=0))
    )
    assert [
        row["budget"] for row in compute_weights(spark, MixTarget(), {"only": 7})
    ] == [7]
    with pytest.raises(ValueError):
        MixTarget(size=5, max_epochs=4)


def test_mix_fills_token_budgets_evenly_and_deterministically(spark, either_join):
    random = Random(1)
    sources = random.choices(["hot", "warm", None], [20, 3, 1], k=6000)
    rows = [
        (doc_id, source, random.randint(1, 40)) for doc_id, source in enumerate(sources)
    ]
    docs_df = constant_table(spark, rows, "doc_id bigint, source string, tokens bigint")

    def mix(df, seed=0):
        return mix_sources(df, tokens=col("tokens"), block_tokens=500, seed=seed)

    sampled_rows = collect_dicts(mix(docs_df).orderBy("position", "doc_id"))
    for allocation in collect_dicts(compute_source_weights(docs_df)):
        source_rows = [
            row for row in sampled_rows if row["source"] == allocation["source"]
        ]
        epochs, doc_counts = allocation["budget"] / allocation["tokens"], Counter(
            row["doc_id"] for row in source_rows
        )
        assert (
            abs(sum(row["tokens"] for row in source_rows) - allocation["budget"]) <= 20
        )
        assert (
            abs(
                sum(row["tokens"] for row in source_rows if row["position"] < 0.1)
                - allocation["budget"] / 10
            )
            <= 20
        )
        assert {
            doc_counts[row[0]] for row in rows if row[1] == allocation["source"]
        } == {math.floor(epochs), math.ceil(epochs)}

    first_epoch, second_epoch = (
        [
            row["doc_id"]
            for row in sampled_rows
            if (row["source"], row["epoch"]) == (None, e)
        ]
        for e in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert (
        collect_dicts(mix(docs_df.repartition(7)).orderBy("position", "doc_id"))
        == sampled_rows
    )
    assert (
        collect_dicts(mix(docs_df, seed=1).orderBy("position", "doc_id"))
        != sampled_rows
    )


def test_query_samples_balanced_corpus_once_without_python_udfs(spark, written_plans):
    result_df = queries.source_mix(spark, get_sample_data_dir())
    expected = sorted(
        (row["doc_id"], len(row["text"].split()), 0) for row in read_sample_rows()
    )
    assert (
        collect_sorted_tuples(result_df.select("doc_id", "n_tokens", "epoch"))
        == expected
    )
    assert not any(
        keyword in plan
        for plan in [*written_plans, get_query_plan(result_df)]
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_query_preserves_all_document_columns(spark, tmp_path):
    rows = [(1, "one two", "en", "a", 7), (2, "eins\nzwei", "de", "a", 9)]
    docs_df = constant_table(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_sorted_tuples(
            queries.source_mix(spark, str(tmp_path)).select(*docs_df.columns)
        )
        == rows
    )
