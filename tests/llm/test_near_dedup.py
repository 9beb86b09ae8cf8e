from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from crowdgauge.llm import near_dedup, queries
from crowdgauge.llm.bag_minhash import ShingleBags, compute_signatures
from crowdgauge.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.llm.corpora import (
    create_documents_df,
    read_sample_rows,
    get_sample_data_dir,
    collect_by_doc_id,
    generate_text,
    words,
)
from tests.warehouse import collect_sorted_tuples


def bag_of(text, size=5):
    tokens = (text or "").lower().encode().split()
    return Counter(
        tuple(tokens[start : start + size])
        for start in range(max(1, len(tokens) - size + 1))
    )


def multiset_jaccard(first, second):
    return (first & second).total() / (first | second).total()


def brute_force_clusters(texts):
    """Return each text's cluster ID by comparing all pairs that share a shingle."""
    bags, inverted_index, cluster_ids = (
        list(map(bag_of, texts)),
        defaultdict(list),
        list(range(len(texts))),
    )
    for doc_id, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    sizes = [bag.total() for bag in bags]
    for a, b in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        if (
            0.8 <= sizes[a] / sizes[b] <= 1.25
            and multiset_jaccard(bags[a], bags[b]) >= 0.8
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ({"a": 1, "b": 1, "c": 1}, {"b": 1, "c": 1, "d": 1}),
        ({"a": 1}, {"a": 3}),
        ({"a": 5, "b": 6, "c": 1}, {"a": 7, "b": 2}),
        ({"a": 70_000, "b": 1000}, {"a": 50_000, "b": 30_000}),
        (
            {f"w{i}": 1 + i % 4 for i in range(3000)},
            {f"w{i}": 1 + i % 3 for i in range(500, 3500)},
        ),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    first, second, num_hashes = Counter(first), Counter(second), 10_000
    first_sig, second_sig = compute_signatures(
        ShingleBags.of(
            pa.array([" ".join(bag.elements()) for bag in (first, second)]), 1
        ),
        num_hashes,
    )
    assert (first_sig == second_sig).mean() == pytest.approx(
        multiset_jaccard(first, second), abs=4 * 0.5 / num_hashes**0.5
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        "",
        "one",
        generate_text(Random(1), 40),
        "again and " * 300,
        generate_text(Random(2), 5000),
    ]
    individual_signatures = [
        compute_signatures(ShingleBags.of(pa.array([text]), 5), 160)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(ShingleBags.of(pa.array(texts), 5), 160),
        individual_signatures,
    )


def test_query_matches_brute_force_clusters(spark):
    texts = [
        row["text"] for row in sorted(read_sample_rows(), key=lambda row: row["doc_id"])
    ]
    assert collect_by_doc_id(
        queries.near_duplicate_classes(spark, get_sample_data_dir()), "class_id"
    ) == brute_force_clusters(texts)


def test_splitting_large_buckets_into_cells_preserves_clusters(spark, either_join):
    rng = Random(3)
    base, chain = words(rng, 150), [words(rng, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, base, rng.choice([2, 2, 2, 3, 6])) for _ in range(150)
    ]
    texts = [" ".join(tokens) for tokens in variants + chain] + [
        "a third of all rows"
    ] * 80
    rng.shuffle(texts)
    marked_df = mark_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(cell_shingles=5000)
    )
    assert collect_by_doc_id(marked_df, "class_id") == brute_force_clusters(texts)


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_pair_up_blocks", None)
    rng = Random(4)
    boilerplate = generate_text(rng, 70)
    texts = [
        f"{boilerplate} {body}"
        for body in [generate_text(rng, 30) for _ in range(100)]
        for body in (body, body + " more")
    ]
    marked_df = mark_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(cell_shingles=10_000)
    )
    assert collect_by_doc_id(marked_df, "class_id") == [
        doc_id // 2 * 2 for doc_id in range(200)
    ]


def test_replication_is_bounded_for_texts_exceeding_cell_size(spark, monkeypatch):
    rng = Random(7)
    row_counts = []
    original_link = near_dedup._link_within_cells

    def link_spy(cells_df, *args):
        row_counts.append(cells_df.count())
        return original_link(cells_df, *args)

    monkeypatch.setattr(near_dedup, "_link_within_cells", link_spy)
    chain = [words(rng, 2000)]
    for _ in range(5):
        chain.append(apply_random_edits(rng, chain[-1], 35))
    texts = [" ".join(tokens) for tokens in chain]
    marked_df = mark_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(cell_shingles=10)
    )
    assert collect_by_doc_id(marked_df, "class_id") == brute_force_clusters(texts)
    assert max(row_counts) <= len(texts) ** 3


def test_threshold_is_inclusive_and_counts_repeated_shingles(spark):
    at_threshold = words(Random(5), 104)
    below_threshold = words(Random(6), 104)
    texts = [
        " ".join(tokens)
        for tokens in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    ] + ["ha " * 100, "ha " * 50, "HA\n" * 90]
    assert collect_by_doc_id(
        mark_near_duplicates(create_documents_df(spark, texts)), "class_id"
    ) == [0, 0, 2, 3, 4, 5, 4]


def test_handles_short_texts_and_null_or_duplicate_ids(spark):
    texts = [
        None,
        " ",
        "two words",
        "Two  words",
        "words two",
        "two words",
        "two words",
    ]
    docs = create_documents_df(spark, texts, ids=[1, 2, 3, 4, 5, None, 3])
    assert collect_sorted_tuples(drop_near_duplicates(docs).select("doc_id")) == [
        (None,),
        (1,),
        (3,),
        (3,),
        (5,),
    ]
