from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest

from corpus_pipeline import without_repeated_lines
from crowdgauge.llm import queries, queries_sql
from crowdgauge.llm.line_dedup import (
    drop_repeated_lines,
    remove_repeated_lines,
    find_repeated_line_runs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    get_sample_data_dir,
    collect_by_doc_id,
    run_sql,
)
from tests.warehouse import assert_same_rows, get_query_plan, collect_sorted_tuples


def brute_force_line_dedup(texts, min_run):
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n") if text else []
        non_blank_lines = [
            (i, line.strip(" \t\v\f\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\v\f\r")
        ]
        removed_indices = set()
        for start in range(len(non_blank_lines) - min_run + 1):
            indices, run = zip(*non_blank_lines[start : start + min_run])
            if run in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append(
            (
                deduplicated_text if removed_indices else text,
                len(lines),
                len(removed_indices),
            )
        )
    return results


def test_query_matches_reference_sql_without_python_udfs(spark, written_plans):
    result_df = queries.repeated_lines(spark, get_sample_data_dir())
    assert_same_rows(
        result_df,
        run_sql(queries_sql.REPEATED_LINES, pa.Table.from_pylist(read_sample_rows())),
    )
    assert not any(
        keyword in plan
        for plan in [*written_plans, get_query_plan(result_df)]
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_query_and_pipeline_stage_remove_one_and_two_line_duplicates(spark, tmp_path):
    docs_df = create_documents_df(
        spark, ["a\nb\nc", "d\nb\ne", "a\nb\nf", "c", "g\ng", "h\n\n a\r"]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected_texts = ["a\nb\nc", "d\ne", "f", "", "g", "h\n"]
    expected_removed_counts = [0, 1, 2, 1, 1, 1]

    result_df = queries.repeated_lines(spark, str(tmp_path))
    assert collect_by_doc_id(result_df, "n_lines_removed") == expected_removed_counts
    assert collect_by_doc_id(result_df, "kept_sha256") == [
        sha256(text.encode()).hexdigest() for text in expected_texts
    ]
    assert_same_rows(result_df, run_sql(queries_sql.REPEATED_LINES, docs_df.toArrow()))
    assert collect_by_doc_id(
        without_repeated_lines(spark, docs_df, str(tmp_path)), "text"
    ) == [text for text in expected_texts if text]


@pytest.mark.parametrize(("min_run", "gram"), [(1, 1), (3, 2), (5, 2)])
def test_line_dedup_matches_brute_force(spark, either_join, min_run, gram):
    random = Random(min_run)
    lines = ["a", "b", " b\r", "c", "d", "é", "", "\t"]
    texts = [
        "\n".join(random.choices(lines, k=random.randrange(25))) for _ in range(120)
    ] + EDGE_CASE_TEXTS
    result_df = remove_repeated_lines(create_documents_df(spark, texts), min_run, gram)
    assert collect_by_doc_id(
        result_df, "text", "n_lines", "n_lines_removed"
    ) == brute_force_line_dedup(texts, min_run)


def test_deduplicates_long_document_with_many_runs(spark):
    text = "\n".join(f"line {i}\nx\ny\nz" for i in range(20_000))
    result_df = remove_repeated_lines(create_documents_df(spark, [text]))
    assert collect_by_doc_id(
        result_df, "text", "n_lines", "n_lines_removed"
    ) == brute_force_line_dedup([text], 3)


def test_matches_are_extended_to_maximal_runs(spark):
    docs_df = create_documents_df(
        spark, ["a\nb\nc\nd\ne\nf", "x\na\nb\n\nc\nd\ne\nf\ny\nb\nc\nd"]
    )
    assert collect_by_doc_id(find_repeated_line_runs(docs_df), "runs") == [
        [{"start": 1, "end": 8}, {"start": 9, "end": 12}]
    ]


def test_drops_emptied_documents_and_handles_duplicate_and_null_ids(spark):
    texts = [
        "a\nb\nc",
        "a\nb\nc",
        "a\nb\nc\n",
        "a\nb\nc\nmore",
        "p\nq\nr\ns",
        "a\nb\nc",
        "",
    ]
    docs_df = create_documents_df(
        spark, texts, ids=[1, 1, 2, 3, 3, None, 4]
    ).selectExpr("*", "-1L AS n_chars")
    assert collect_sorted_tuples(drop_repeated_lines(docs_df)) == [
        (None, "a\nb\nc", -1),
        (1, "a\nb\nc", -1),
        (1, "a\nb\nc", -1),
        (3, "more", 4),
        (3, "p\nq\nr\ns", -1),
        (4, "", -1),
    ]
