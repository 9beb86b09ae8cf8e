"""Test every operator and pipeline stage on nulls, duplicate rows, very long texts, column conflicts and empty input."""

import os
from random import Random

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from crowdgauge.llm.decontamination import flag_contamination
from crowdgauge.llm.exact_dedup import drop_exact_duplicates
from crowdgauge.llm.language_id import fit_language_model, identify_languages
from crowdgauge.llm.line_dedup import remove_repeated_lines
from crowdgauge.llm.mixing import MixTarget, mix_sources
from crowdgauge.llm.near_dedup import mark_near_duplicates
from crowdgauge.llm.queries import TOKENIZER_FILE
from crowdgauge.llm.secret_scan import scan_secrets
from crowdgauge.llm.substring_dedup import remove_repeated_passages
from crowdgauge.llm.token_counts import PrefixCounter, count_tokens
from crowdgauge.llm.toxicity import fit_toxicity_model, score_toxicity
from crowdgauge.sources.constants import constant_table
from crowdgauge.sources.scratch import materialize
from tests.llm.corpora import get_sample_data_dir, generate_text
from tests.warehouse import assert_plans_scalable, collect_dicts

# Names of the operators' intermediate and output columns, plus names that need quoting.
CONFLICTING_COLUMNS = (
    *"score kept threshold leaks secrets position weight n_tokens n_words text_tag digest label draw count".split(),
    *"root cell block tokens document runs places key value".split(),
    "a.b",
    "back`tick",
)

ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, generate_text(Random(1), 150_000).replace("za ", "za\n"), "en", "a", None),
    (4, "x" * 200_000, "de", "b", 200_000),
    *[(5, generate_text(Random(2), 80).replace("a ", "a\n"), "de", None, 1)] * 2,
    (None, "no id here", "en", "b", 10),
    (-(2**63), "the smallest id", None, "", 15),
]
ALL_IDS = [row[0] for row in ROWS]


def count_with_given_tokenizer(docs):
    return count_tokens(
        docs,
        PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)),
        10,
    )


def score_by_own_labels(docs):
    return score_toxicity(
        docs,
        fit_toxicity_model(
            docs, docs.selectExpr("doc_id", "nullif(doc_id % 3, 2) AS toxic")
        ),
    )


def stage(name):
    return lambda docs: dict(STAGES)[name](
        docs.sparkSession, docs, get_sample_data_dir()
    )


def remove_duplicate_lines(rows, recount):
    """Return the rows with previously seen lines removed. If `recount` is set, update `n_chars` for modified texts."""
    seen, updates = set(), {}
    for doc_id, text in sorted(
        {(row["doc_id"], row["text"]) for row in rows if row["doc_id"] is not None}
    ):
        lines = []
        for line in (text or "").split("\n"):
            if not line.strip() or line.strip() not in seen:
                lines.append(line)
            seen.add(line.strip())
        if text and (deduped_text := "\n".join(lines)) != text:
            updates[doc_id] = (
                {"text": deduped_text, "n_chars": len(deduped_text)}
                if recount
                else {"text": deduped_text}
            )
    return [row | updates.get(row["doc_id"], {}) for row in rows]


# Each case is (transform, added columns, IDs of dropped rows). None skips the check on dropped rows.
CASES = {
    "decontamination": (
        lambda docs: flag_contamination(
            docs, docs.selectExpr("doc_id AS item_id", "text")
        ),
        "leaks contaminated",
        [],
    ),
    "language_id": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        "lang_pred score",
        [],
    ),
    "token_counts": (count_with_given_tokenizer, "n_tokens fit_chars fit_tokens", []),
    "toxicity": (score_by_own_labels, "score threshold rejected", []),
    "line_dedup": (remove_repeated_lines, "n_lines n_lines_removed", []),
    "secret_scan": (scan_secrets, "secrets fully_decoded", []),
    "substring_dedup": (remove_repeated_passages, "n_words n_removed removed", []),
    "near_dedup": (mark_near_duplicates, "class_id kept", []),
    "exact_dedup": (drop_exact_duplicates, "", [1]),
    "mixing": (
        lambda docs: mix_sources(docs, MixTarget(entropy=0)),
        "epoch position weight exponent",
        [1, 2],
    ),
    "line_dedup_stage": (stage("line_dedup"), "", []),
    "near_dedup_stage": (stage("near_dedup"), "", [2]),
    "decontamination_stage": (stage("decontamination"), "", []),
    "toxicity_stage": (stage("toxicity"), "", None),
    "mixing_stage": (stage("mixing"), "epoch position weight exponent", None),
}


@pytest.fixture(scope="module")
def odd(spark):
    docs = constant_table(
        spark,
        ROWS,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    return materialize(
        docs.withColumns(
            {name: lit("mine") for name in CONFLICTING_COLUMNS}
        ).repartition(2)
    )


@pytest.mark.parametrize("name", CASES)
def test_preserves_edge_case_rows_and_passthrough_columns(odd, written_plans, name):
    transform, added_columns, dropped_ids = CASES[name]
    result_df = transform(odd)
    assert sorted(result_df.columns) == sorted({*odd.columns, *added_columns.split()})
    assert_plans_scalable(result_df, written_plans)

    rows, expected_rows = collect_dicts(result_df), collect_dicts(
        odd.drop(*added_columns.split())
    )
    if name in ("line_dedup", "line_dedup_stage"):
        expected_rows = remove_duplicate_lines(
            expected_rows, recount=name == "line_dedup_stage"
        )
    assert all(
        {column: row[column] for column in expected_rows[0]} in expected_rows
        for row in rows
    )
    assert all(
        row[column] != "mine" for row in rows for column in added_columns.split()
    )
    if dropped_ids is not None:
        assert sorted(str(row["doc_id"]) for row in rows) == sorted(
            str(i) for i in ALL_IDS if i not in dropped_ids
        )


@pytest.mark.parametrize("name", CASES)
def test_empty_input_returns_empty_result(odd, name):
    transform, added_columns, _ = CASES[name]
    result_df = transform(materialize(odd.limit(0)))
    assert sorted(result_df.columns) == sorted({*odd.columns, *added_columns.split()})
    assert result_df.collect() == []
