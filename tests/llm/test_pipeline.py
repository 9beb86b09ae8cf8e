"""Test the pipeline end to end on a corpus with one case per stage. The texts and the toxic term are synthetic."""

from random import Random

import corpus_pipeline
from crowdgauge.llm.corpus import read_corpus_table
from crowdgauge.sources.constants import constant_table
from tests.llm.corpora import generate_text
from tests.warehouse import collect_dicts


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    rng = Random(1)
    footer = "\n".join(generate_text(rng, 5) for _ in range(3))
    benchmark_parts = [generate_text(rng, 10) for _ in range(3)]
    texts = {doc_id: generate_text(rng, 100) for doc_id in range(300)}
    toxic_ids = set(range(200, 300))
    texts |= {
        doc_id: f"{generate_text(rng, 50)} grumblex {generate_text(rng, 50)}"
        for doc_id in sorted(toxic_ids)
    }
    texts |= {doc_id: f"{texts[doc_id]}\n{footer}" for doc_id in (1, 2)}
    texts |= {
        3: footer,
        5: texts[4] + " again",
        6: texts[4].upper(),
        7: f"{benchmark_parts[2]} {texts[7]} {benchmark_parts[0]} {benchmark_parts[1]}",
    }
    rows = [
        (doc_id, text, "en", "small" if doc_id % 5 == 0 else "large", len(text))
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": (
            rows,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "labels": (
            [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(20, 290)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": ([(0, " ".join(benchmark_parts))], "item_id bigint, text string"),
    }
    for name, (table_rows, schema) in tables.items():
        constant_table(spark, table_rows, schema).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    stage_outputs = []
    original_materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda docs: stage_outputs.append(original_materialize(docs))
        or stage_outputs[-1],
    )
    mixed_rows = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))

    remaining_ids, input_dtypes = (
        set(texts),
        read_corpus_table(spark, str(tmp_path)).dtypes,
    )
    for stage_df, removed_ids in zip(
        stage_outputs[:-1], [toxic_ids, {3}, {5, 6}, {7}], strict=True
    ):
        remaining_ids -= removed_ids
        assert stage_df.dtypes == input_dtypes
        assert sorted(row["doc_id"] for row in collect_dicts(stage_df)) == sorted(
            remaining_ids
        )
    assert [
        row["doc_id"]
        for row in collect_dicts(stage_outputs[-2])
        if footer in row["text"]
    ] == [1]
    assert all(
        row["doc_id"] in remaining_ids and row["n_chars"] == len(row["text"])
        for row in mixed_rows
    )
    assert sum(row["source"] == "small" for row in mixed_rows) > 0.35 * len(mixed_rows)
