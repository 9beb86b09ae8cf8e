from random import Random

import pyarrow as pa
import pytest

from crowdgauge.llm import queries, queries_sql
from crowdgauge.llm.exact_dedup import (
    _flag_duplicate_candidates,
    _partition_positions_by_shard,
    drop_exact_duplicates,
    exact_duplicates,
)
from crowdgauge.operators.joins import BROADCAST_SETTING
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    get_sample_data_dir,
    collect_by_doc_id,
    run_sql,
    words,
)
from tests.warehouse import assert_same_rows, get_query_plan, collect_sorted_tuples


def test_query_matches_reference_sql_without_python_udfs(spark, written_plans):
    result_df = queries.exact_duplicate_groups(spark, get_sample_data_dir())
    assert_same_rows(
        result_df,
        run_sql(
            queries_sql.EXACT_DUPLICATE_GROUPS, pa.Table.from_pylist(read_sample_rows())
        ),
    )
    assert not any(
        keyword in plan
        for plan in [*written_plans, get_query_plan(result_df)]
        for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize(
    "limit",
    ["0", "5000", "1000000"],
    ids=["no filter", "part of the filter", "whole filter"],
)
def test_result_is_independent_of_broadcast_limit(spark, settings, limit):
    settings({BROADCAST_SETTING: limit})
    duplicate_texts = [
        f"one of {group_size}" for group_size in range(1, 40) for _ in range(group_size)
    ]
    docs_df = create_documents_df(
        spark,
        [
            *words(Random(1), 6000),
            *duplicate_texts,
            *["a third"] * 3000,
            *EDGE_CASE_TEXTS,
        ],
    )
    assert_same_rows(
        exact_duplicates(docs_df),
        run_sql(queries_sql.EXACT_DUPLICATE_GROUPS, docs_df.toArrow()),
    )


def test_case_folding_is_ascii_only_and_null_equals_empty(spark):
    docs_df = create_documents_df(
        spark, ["Émile Z", "ÉMILE z", "émile z", None, "", "K", "\u212a", "k"]
    )
    assert collect_by_doc_id(exact_duplicates(docs_df), "keep_id") == [
        1,
        1,
        2,
        4,
        4,
        7,
        6,
        7,
    ]
    assert collect_by_doc_id(drop_exact_duplicates(docs_df), "doc_id") == [
        1,
        2,
        4,
        6,
        7,
    ]


def test_keeps_all_tied_ids_and_prefers_non_null_ids(spark):
    groups_df = exact_duplicates(
        create_documents_df(spark, ["a", "a", "a", "b"], ids=[7, 7, None, None])
    ).drop("text_sha256")
    assert collect_sorted_tuples(groups_df) == [
        (None, None, 1, True),
        (None, 7, 3, False),
        (7, 7, 3, True),
        (7, 7, 3, True),
    ]


def test_candidate_filter_flags_all_duplicates_with_few_false_positives(spark):
    digests_df = spark.range(30_000).selectExpr(
        "id", "unhex(sha2(string(greatest(id, 9999)), 256)) AS digest"
    )
    candidates_df = _flag_duplicate_candidates(digests_df, rows_per_block=4).where(
        "suspect"
    )
    assert candidates_df.where("id < 10000").count() == 10_000
    assert candidates_df.where("id >= 10000").count() < 0.02 * 20_000


def test_hot_position_is_emitted_twice_per_task_and_counted_within_its_shard(spark):
    positions_df = spark.range(9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 7, id * 100000000) AS place"
    )
    counts_df = (
        _partition_positions_by_shard(positions_df, blocks=10**9)
        .groupBy("shard", "place")
        .count()
    )
    assert get_query_plan(counts_df).count("hashpartitioning") == 2
    unique_counts = [(i * 10**8, 1) for i in range(9000) if i % 3]
    assert sorted(collect_sorted_tuples(counts_df.drop("shard"))) == [
        (7, 6),
        *unique_counts,
    ]
