"""Tests for fuzzy name matching against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest

from showloom.matching import queries
from tests.support import assert_same_rows, connected_components, fetch, one_edit_apart

TABLES = ["small", "odd", "empty"]
RUNS = {
    queries.match_misspelled_actors: TABLES,
    queries.cluster_director_spellings: TABLES,
}

pytestmark = pytest.mark.parametrize("tables", TABLES)


def _count_mentions(folder: str, dimension: str) -> Counter[str]:
    items = fetch(
        folder, f"SELECT name FROM document_items WHERE dimension = '{dimension}'"
    )
    return Counter(name for (name,) in items)


def test_matches_misspelled_actors(rows_of, folders, tables):
    known_names = {
        name for (name,) in fetch(folders[tables], "SELECT actor FROM casting")
    }
    unknown_names = _count_mentions(folders[tables], "casting").keys() - known_names
    pairs = [
        pair for pair in product(unknown_names, known_names) if one_edit_apart(*pair)
    ]
    candidate_counts = Counter(staged for staged, _ in pairs)
    expected = [(staged, stored, candidate_counts[staged]) for staged, stored in pairs]
    assert_same_rows(rows_of(queries.match_misspelled_actors, tables), expected)


def test_clusters_director_spellings(rows_of, folders, tables):
    mention_counts = _count_mentions(folders[tables], "directors")

    def find_similar_names(name: str) -> list[str]:
        a = name.lower()
        return [
            b for b in mention_counts if a == b.lower() or one_edit_apart(a, b.lower())
        ]

    expected = []
    for cluster in connected_components(mention_counts, find_similar_names):
        canonical_name = min(cluster, key=lambda name: (-mention_counts[name], name))
        expected += [
            (name, mention_counts[name], canonical_name, len(cluster))
            for name in cluster
        ]
    assert_same_rows(rows_of(queries.cluster_director_spellings, tables), expected)
