import os
import sys
from random import Random

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from crowdgauge.llm import queries, token_counts
from crowdgauge.llm.token_counts import (
    PrefixCounter,
    longest_prefix,
    truncate_to_budget,
    with_prefix_counts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    get_sample_data_dir,
    collect_by_doc_id,
)

FRAGMENTS = [
    *"the in form ation al ly The aaaa 's 'll 're 've 'd ' l r 12 0000 ... !! < | > é 漢 😀 ² ٣ ـ".split(),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\x1c",
        "\x85",
        "\u0301",
    ),
    *("<|endoftext|>", "<|endof"),
]


def tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(tokenizer_path())


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_prefix_counts_match_tokenizing_each_prefix(counter, library_counts):
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=20)) for _ in range(600)]
    for text in [*texts, "", "=" * 300, " " * 50 + "x", "ab" * 200]:
        assert counter.table(text).tolist() == library_counts(
            text[:end] for end in range(len(text) + 1)
        ), text


def test_counts_match_reference_tokenizer_across_unicode(counter, library_counts):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    texts = [
        "".join(f"{chr(code)}'s {chr(code)}  " for code in code_points[i : i + 500])
        for i in range(0, len(code_points), 500)
    ]
    assert [counter.table(text)[-1] for text in texts] == library_counts(texts)


def test_truncation_keeps_longest_prefix_within_budget(spark, counter, library_counts):
    texts = [
        *EDGE_CASE_TEXTS,
        "an internationalization of it",
        "😀😀😀",
        "one two  \n three",
    ]
    docs = create_documents_df(spark, texts)
    prefix_counts = [
        library_counts((text or "")[:end] for end in range(len(text or "") + 1))
        for text in texts
    ]
    max_prefix_lengths = [
        max(end for end, count in enumerate(counts) if count <= 3)
        for counts in prefix_counts
    ]

    truncated_rows = collect_by_doc_id(
        truncate_to_budget(docs, counter, 3), "text", "n_tokens", "fit_tokens"
    )
    assert truncated_rows == [
        (text and text[:end], counts[-1], counts[end])
        for text, counts, end in zip(texts, prefix_counts, max_prefix_lengths)
    ]
    prefix_counts_df = with_prefix_counts(docs, counter).withColumn(
        "fit", longest_prefix(col("prefix_tokens"), 3)
    )
    assert collect_by_doc_id(prefix_counts_df, "prefix_tokens", "fit") == list(
        zip(prefix_counts, max_prefix_lengths)
    )


def test_cache_size_is_bounded_for_long_texts_without_whitespace(
    counter, library_counts, monkeypatch
):
    monkeypatch.setattr(token_counts, "_MEMO_CHARACTERS", 5000)
    rng = Random(2)
    texts = ["".join(rng.choices("ACGT", k=2000)) for _ in range(20)]
    assert [counter.table(text)[-1] for text in texts] == library_counts(texts)
    assert sum(map(len, counter._steps)) <= 5000


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        PrefixCounter(tokenizer_path("word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark, library_counts):
    texts = [
        row["text"] for row in sorted(read_sample_rows(), key=lambda row: row["doc_id"])
    ]
    expected = [
        (len(text.encode()), count, count > 1024)
        for text, count in zip(texts, library_counts(texts))
    ]
    assert (
        collect_by_doc_id(
            queries.document_tokens(spark, get_sample_data_dir()),
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )
