import re
from random import Random

import pyarrow as pa
import pytest

from crowdgauge.llm import queries, queries_sql
from crowdgauge.llm.shards import SETTLED, unpack_entries
from crowdgauge.llm.substring_dedup import (
    _BLOCK_ENTRY,
    _emit_blocks,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    get_sample_data_dir,
    collect_by_doc_id,
    generate_text,
    run_sql,
    words,
)
from tests.warehouse import assert_same_rows, collect_sorted_tuples


def split(text):
    return re.findall("[^ \t-\r]+", text or "")


def brute_force_substring_dedup(texts, width):
    seen, deduped_docs = set(), []
    for tokens in map(split, texts):
        windows = [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        deduped_docs.append(
            [
                word
                for position, word in enumerate(tokens)
                if position not in duplicate_positions
            ]
        )
        seen.update(windows)
    return deduped_docs


def assert_matches_brute_force(spark, texts, width):
    rows = collect_by_doc_id(
        remove_repeated_passages(create_documents_df(spark, texts), width),
        "text",
        "n_words",
        "n_removed",
    )
    for (text, n_words, n_removed), input_text, expected_words in zip(
        rows, texts, brute_force_substring_dedup(texts, width), strict=True
    ):
        assert (split(text), n_words, n_words - n_removed) == (
            expected_words,
            len(split(input_text)),
            len(expected_words),
        )


def test_query_matches_reference_sql(spark):
    expected = run_sql(
        queries_sql.REPEATED_PASSAGES, pa.Table.from_pylist(read_sample_rows())
    )
    assert_same_rows(queries.repeated_passages(spark, get_sample_data_dir()), expected)


def test_digest_ignores_whitespace_differences(spark, tmp_path):
    docs = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, " a\vb \f c\r\nd\te  f\x1cg\x85h \n"]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = run_sql(queries_sql.REPEATED_PASSAGES, docs.toArrow())
    assert_same_rows(queries.repeated_passages(spark, str(tmp_path)), expected)


def test_detects_50_word_but_not_49_word_duplicates_at_every_offset(spark, either_join):
    rng, texts = Random(1), []
    for offset in range(27):
        for length in (49, 50):
            passage = generate_text(rng, length)
            texts += [
                f"{generate_text(rng, prefix_length)} {passage}\n{generate_text(rng, 3)}"
                for prefix_length in (offset, 7)
            ]
    assert_matches_brute_force(spark, texts, 50)


@pytest.mark.parametrize("width", [1, 2, 7, 10])
def test_removes_overlapping_duplicates_with_small_vocabulary(spark, width):
    rng = Random(width)
    texts = [
        " ".join(rng.choices(["a", "A", "ä" * 9], k=rng.randrange(60)))
        for _ in range(150)
    ]
    assert_matches_brute_force(
        spark, [*texts, *EDGE_CASE_TEXTS, "a " * 500, "a " * 900], width
    )


def test_removed_spans_with_mixed_whitespace_and_null_or_duplicate_ids(spark):
    texts = [
        "a b c a b c",
        "a b c a b c",
        " x\ta  b c\ny\n\nc a b",
        "p q r s t u v w",
        "a b c",
        None,
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, texts, ids=[1, 1, 2, 2, None, 3]), 3
    )
    assert collect_sorted_tuples(result_df.select("doc_id", "text", "removed")) == [
        (None, "a b c", []),
        (1, "a b c a b c", []),
        (1, "a b c a b c", []),
        (2, " x\ty\n\n", [(1, 4), (5, 8)]),
        (2, "p q r s t u v w", []),
        (3, None, []),
    ]


def test_hot_passage_is_emitted_to_index_once_per_batch():
    def count_index_entries(num_copies):
        batch = pa.record_batch(
            {
                "doc_id": range(num_copies),
                "text": [" ".join(words(Random(1), 100))] * num_copies,
            }
        )
        emitted = unpack_entries(
            _emit_blocks([batch], block=25, shards=8), _BLOCK_ENTRY
        )
        return sum(len(entries) for role, entries in emitted if role != SETTLED)

    assert count_index_entries(1000) == count_index_entries(1) == 4 + 76
