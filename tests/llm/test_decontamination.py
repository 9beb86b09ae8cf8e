import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from crowdgauge.llm import decontamination, queries
from crowdgauge.llm.decontamination import (
    TilingConfig,
    drop_contaminated,
    flag_contamination,
    greedy_tiles,
)
from crowdgauge.llm.words import mix64
from crowdgauge.sources.constants import constant_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    get_sample_data_dir,
    collect_by_doc_id,
    generate_text,
    words,
)


def brute_force_tiles(pattern, text, min_tile):
    """Repeatedly mark the longest remaining match (earliest on ties) until none reaches `min_tile`."""
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        best = (0, 0, 0)
        for pattern_start, text_start in product(range(len(pattern)), range(len(text))):
            pairs = zip([*pattern[pattern_start:], None], [*text[text_start:], None])
            length = next(i for i, (a, b) in enumerate(pairs) if a is None or a != b)
            best = max(
                best, (pattern_start, text_start, length), key=lambda tile: tile[2]
            )
        pattern_start, text_start, length = best
        if length < min_tile:
            return tiles
        tiles.append(best)
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length


def items(spark, *rows):
    return constant_table(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize("min_tile", [1, 2, 4])
def test_tiling_matches_brute_force(min_tile):
    random = Random(min_tile)
    for _ in range(150):
        pattern, text = (
            np.array(random.choices([1, 2, 3], k=random.randint(1, size)))
            for size in (20, 40)
        )
        tiles = greedy_tiles(
            mix64(pattern), mix64(text), min_tile, np.ones(len(text), bool)
        )
        assert tiles == brute_force_tiles(pattern, text, min_tile)


def test_seed_join_has_no_false_negatives(spark, either_join):
    random = Random(1)
    patterns = [random.choices("abcd", k=random.randint(4, 14)) for _ in range(4)]
    texts = [random.choices("abcd", k=random.randrange(80)) for _ in range(60)]
    flagged_df = flag_contamination(
        create_documents_df(spark, list(map(" ".join, texts))),
        items(spark, *enumerate(map(" ".join, patterns))),
    )
    for text, leaks in zip(texts, collect_by_doc_id(flagged_df, "leaks"), strict=True):
        coverages = [
            sum(tile[2] for tile in brute_force_tiles(item, text, 4)) / len(item)
            for item in patterns
        ]
        expected = sorted(
            (-coverage, item_id)
            for item_id, coverage in enumerate(coverages)
            if coverage >= 0.5
        )
        assert [(-leak["coverage"], leak["item_id"]) for leak in leaks] == expected


def test_flags_reordered_and_reformatted_items_but_not_repeated_phrases(spark):
    random = Random(2)
    parts = [generate_text(random, 6) for _ in range(5)]
    reordered_text = " ".join(
        f"{generate_text(random, 9)} “{part.upper()}”," for part in reversed(parts)
    )
    texts = [
        reordered_text,
        f"{generate_text(random, 60_000)} {' '.join(parts[:3])}",
        f"{parts[0]} x " * 9,
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = items(
        spark,
        *[(7, ". ".join(parts))] * 2,
        (8, None),
        (9, "word"),
        (None, generate_text(random, 20)),
    )

    (reordered,), (partial,), *others = collect_by_doc_id(
        flag_contamination(create_documents_df(spark, texts), benchmark_df), "leaks"
    )
    assert (reordered["item_id"], reordered["coverage"], len(reordered["tiles"])) == (
        7,
        1.0,
        5,
    )
    assert partial["tiles"] == [{"item_start": 0, "doc_start": 60_000, "length": 18}]
    assert not any(others)


def find_leaks(text, patterns):
    benchmark = pa.table({"item_id": range(len(patterns)), "text": patterns})
    return (
        decontamination._SeedIndex(benchmark, TilingConfig())
        .leaks(pa.array([text]))[0]
        .as_py()
    )


def test_tile_offsets_match_brute_force_on_full_text():
    random = Random(4)
    for _ in range(60):
        pattern = random.choices("abc", k=16)
        text = random.choices("abcd", k=120)
        expected = sorted(brute_force_tiles(pattern, text, 4))
        leaks = find_leaks(" ".join(text), [" ".join(pattern)])
        actual = [tuple(tile.values()) for leak in leaks for tile in leak["tiles"]]
        assert actual == (
            expected if sum(length for *_, length in expected) >= 8 else []
        )


def test_document_containing_entire_benchmark_is_not_rescanned_per_item(monkeypatch):
    random, scanned_lengths = Random(5), []
    patterns = [generate_text(random, 20) for _ in range(200)]

    def greedy_tiles_spy(pattern, text, *args):
        scanned_lengths.append(len(text))
        return greedy_tiles(pattern, text, *args)

    monkeypatch.setattr(decontamination, "greedy_tiles", greedy_tiles_spy)
    leaks = find_leaks("\n".join(patterns), patterns)
    assert [leak["tiles"][0]["doc_start"] for leak in leaks] == list(range(0, 4000, 20))
    assert sum(scanned_lengths) == 4000


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, words(Random(3), 5) + ["a b c d e f"]),
            items(spark),
        ).count()
        == 6
    )


def test_query_flags_verbatim_items_but_not_clean_documents(spark):
    def get_ngrams(text):
        tokens = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*[tokens[offset:] for offset in range(4)]))

    benchmark = [row["text"] for row in read_sample_rows("benchmark")]
    benchmark_ngrams = set().union(*map(get_ngrams, benchmark))
    flags = dict(
        collect_by_doc_id(
            queries.benchmark_leaks(spark, get_sample_data_dir()),
            "doc_id",
            "contaminated",
        )
    )
    assert any(flags.values())
    for row in read_sample_rows():
        assert flags[row["doc_id"]] >= any(item in row["text"] for item in benchmark)
        assert flags[row["doc_id"]] <= (
            len(get_ngrams(row["text"]) & benchmark_ngrams) > 1
        )


def test_query_lists_all_matched_items_per_document(spark, tmp_path):
    random = Random(4)
    prefix, suffix, second, third = (
        generate_text(random, count) for count in (15, 5, 20, 20)
    )
    items(spark, (1, f"{prefix} {suffix}"), (2, second), (3, third)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    create_documents_df(
        spark, [f"{prefix} {third} {second}", third, None]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_doc_id(
        queries.benchmark_leaks(spark, str(tmp_path)),
        "item_id",
        "item_ids",
        "coverages",
    ) == [
        (2, "[2,3,1]", "[1.0,1.0,0.75]"),
        (3, "[3]", "[1.0]"),
        (None, "[]", "[]"),
    ]
