"""Check pair counts, clusters and reach plans against brute-force results computed with Python sets."""

from fractions import Fraction
from random import Random

import pytest

from crowdgauge.operators.components import connected_components
from crowdgauge.operators.reach_plans import build_greedy_plan
from crowdgauge.operators.similarity import find_most_similar_items, cluster_by_overlap
from crowdgauge.sources.constants import constant_table
from tests.warehouse import collect_sorted_tuples


@pytest.fixture(scope="module", params=[1, 2])
def audiences(request):
    """Generate audiences for 90 items from regular users and 12 high-degree hub users; many have only hub users."""
    rng = Random(request.param)
    users_by_item = {
        item: {-hub for hub in range(1, 13) if rng.random() < 0.9 / hub**0.5}
        for item in range(-5, 85)
    }
    for user in range(150):
        base_item = rng.randrange(50)
        for _ in range(rng.randint(1, 6)):
            users_by_item[base_item + rng.randrange(4)].add(user)
    return {
        **{item: users for item, users in users_by_item.items() if users},
        1000: {1000},
    }


@pytest.fixture
def memberships(spark, audiences):
    rows = [(item, user) for item, users in audiences.items() for user in users]
    return constant_table(
        spark, [*rows, *rows[:50], (None, 1), (1, None)], "item bigint, user_id bigint"
    )


@pytest.mark.parametrize("hub_min_items", [10, 1000])
def test_most_similar_items_match_brute_force(audiences, memberships, hub_min_items):
    expected = []
    for item, users in audiences.items():
        scores = [
            (
                other_item,
                len(users & other_users),
                len(users & other_users) / len(users | other_users),
            )
            for other_item, other_users in audiences.items()
            if other_item != item and users & other_users
        ]
        top_scores = sorted(scores, key=lambda score: (-score[2], score[0]))[:3]
        expected += [
            (item, rank, *score) for rank, score in enumerate(top_scores, start=1)
        ]
    assert collect_sorted_tuples(
        find_most_similar_items(memberships, "item", 3, hub_min_items)
    ) == sorted(expected)


def test_clusters_match_brute_force(audiences, memberships):
    clusters = {item: {item} for item in audiences}
    for item, users in audiences.items():
        for other_item, other_users in audiences.items():
            if len(users & other_users) >= 5 and 2 * len(users & other_users) >= len(
                users | other_users
            ):
                merged = clusters[item] | clusters[other_item]
                clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (
            item,
            min(cluster),
            len(cluster),
            len(set().union(*[audiences[member] for member in cluster])),
        )
        for item, cluster in clusters.items()
    ]
    assert max(map(len, clusters.values())) > 2
    assert collect_sorted_tuples(
        cluster_by_overlap(memberships, "item", 5, Fraction(1, 2), hub_min_items=10)
    ) == sorted(expected)


def test_connected_components_resolve_long_chains_spanning_tasks(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    nodes = Random(3).sample(range(2**60, 2**60 + 1000), 240)
    chains = [nodes[:200], nodes[200:]]
    edges = [(a, b) for chain in chains for a, b in zip(chain, chain[1:])]
    components = connected_components(
        constant_table(spark, [*edges, (5, 5), edges[0][::-1]], "a bigint, b bigint")
    )
    assert collect_sorted_tuples(components) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


@pytest.mark.parametrize("shortlist", [2, 16])
def test_greedy_plan_matches_brute_force(audiences, memberships, shortlist):
    expected, reached = [], set()
    for step in range(1, 9):
        item = min(audiences, key=lambda item: (-len(audiences[item] - reached), item))
        users = audiences[item]
        expected.append(
            (step, item, len(users), len(users - reached), len(users | reached))
        )
        reached |= users
    assert (
        collect_sorted_tuples(build_greedy_plan(memberships, "item", 8, shortlist))
        == expected
    )


def test_greedy_plan_stops_when_all_users_are_reached(spark):
    rows = [("b", 1), ("b", 2), ("a", 1), ("a", 2), ("c", 3)]
    memberships = constant_table(spark, rows, "item string, user_id bigint")
    assert collect_sorted_tuples(build_greedy_plan(memberships, "item", 10)) == [
        (1, "a", 2, 2, 2),
        (2, "c", 1, 1, 3),
    ]
