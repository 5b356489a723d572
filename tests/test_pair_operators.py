"""Similarity join and graph algorithm tests, checked against brute-force results."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, permutations, product

import pytest

from showloom.operators import edit_distance, graphs, overlap
from tests.support import (
    assert_rows,
    connected_components,
    frame,
    group_by_key,
    force_partitions,
    one_edit_apart,
)


@pytest.fixture(autouse=True)
def spread_over_tasks(spark):
    with force_partitions(spark, 3):
        yield


@pytest.fixture
def memberships():
    """Return memberships of small groups and five large overlapping ones, with duplicate rows."""
    rng = random.Random(4)
    rows = [(f"m{rng.randrange(70)}", f"g{rng.randrange(45)}") for _ in range(220)]
    rows += [(f"m{rng.randrange(70)}", f"large{rng.randrange(5)}") for _ in range(220)]
    return [*rows, ("alone", "own")]


def test_cooccurring_pairs_match_brute_force(spark, memberships):
    groups = group_by_key(memberships)
    expected = [
        (a, b, len(groups[a] & groups[b]), len(groups[a]), len(groups[b]))
        for a, b in combinations(sorted(groups), 2)
        if len(groups[a] & groups[b]) >= 2
    ]
    df = frame(spark, "member string, group string", memberships)
    assert_rows(overlap.find_cooccurring_pairs(df), expected)


@pytest.mark.parametrize("hub_size", [1000, 15, 0])
def test_top_partners_are_exact_regardless_of_hub_threshold(
    spark, memberships, hub_size
):
    groups = group_by_key([*memberships, *product(["m1", "m2"], map(str, range(30)))])
    candidates = group_by_key(
        (a, (-len(groups[a] & groups[b]), b)) for a, b in permutations(groups, 2)
    )
    expected = [
        (member, partner, -neg_overlap, rank)
        for member, member_candidates in candidates.items()
        for rank, (neg_overlap, partner) in enumerate(sorted(member_candidates)[:3], 1)
        if neg_overlap <= -2
    ]
    rows = [
        (member, group)
        for member, member_groups in groups.items()
        for group in member_groups
    ]
    df = frame(spark, "member string, group string", rows)
    assert_rows(overlap.find_top_partners(df, 3, hub_size), expected)


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3), Fraction(1)])
def test_similar_sets_match_brute_force(spark, threshold):
    rng = random.Random(5)
    sets = [set(rng.choices("aaabbcdefghijk", k=rng.randint(1, 12))) for _ in range(90)]
    jaccard = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    }
    expected = [
        (*pair, float(score)) for pair, score in jaccard.items() if score >= threshold
    ]
    df = frame(spark, "id int, items array<string>", enumerate(map(sorted, sets)))
    assert_rows(overlap.find_similar_sets(df, threshold), expected)


@pytest.fixture
def texts():
    rng = random.Random(6)
    return sorted(
        {"".join(rng.choices("aAb😀", k=rng.randint(0, 7))) for _ in range(260)}
    )


def test_one_edit_pairs_match_brute_force(spark, texts):
    left, right = texts[::2], texts[::3]
    dfs = (frame(spark, "text string", zip(side)) for side in (left, right))
    expected = [pair for pair in product(left, right) if one_edit_apart(*pair)]
    assert_rows(edit_distance.one_edit_pairs(*dfs), expected)


def _sorted_groups(groups):
    return sorted(map(sorted, groups))


def test_one_edit_edges_yield_same_components_as_all_pairs(spark, texts):
    edges = edit_distance.one_edit_edges(
        frame(spark, "text string", zip(texts))
    ).collect()
    neighbours = group_by_key([*edges, *((b, a) for a, b in edges)])
    actual = connected_components(texts, lambda text: neighbours.get(text, ()))
    expected = connected_components(
        texts, lambda a: (b for b in texts if one_edit_apart(a, b))
    )
    assert _sorted_groups(actual) == _sorted_groups(expected)


def test_one_edit_edges_reduce_clique_to_star_graph(spark):
    texts = [(f"name{chr(0x4E00 + offset)}",) for offset in range(500)]
    assert (
        edit_distance.one_edit_edges(frame(spark, "text string", texts)).count() == 499
    )


def test_connected_components_of_chains_stars_and_isolated_nodes(spark):
    rng = random.Random(7)
    edges = [(node, node + 1) for node in range(200)] + [
        (300, node) for node in range(300, 400)
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    neighbours = group_by_key([*edges, *((b, a) for a, b in edges)])
    nodes = frame(spark, "node int", zip(range(600)))
    labelled = graphs.with_connected_components(
        nodes, "node", frame(spark, "a int, b int", edges)
    )
    actual = group_by_key(labelled.select("component", "node").collect()).values()
    expected = connected_components(range(600), lambda node: neighbours.get(node, ()))
    assert _sorted_groups(actual) == _sorted_groups(expected)


def test_follow_pointers_resolves_chains_and_returns_null_for_cycles(spark):
    chain = {node: node + 1 for node in range(37)}
    cyclic = {100: 100, 101: 102, 102: 103, 103: 101} | {
        n: n - 1 for n in range(104, 200)
    }
    pointers = frame(spark, "node int, target int", (chain | cyclic | {50: 30}).items())
    expected = [(node, 37, 37 - node) for node in chain] + [(50, 37, 8)]
    assert_rows(
        graphs.follow_pointers(pointers), expected + [(n, None, None) for n in cyclic]
    )
