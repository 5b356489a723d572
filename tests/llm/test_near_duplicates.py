"""Tests for the chosen-path similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest

from showloom.llm.chosen_path import SimilaritySearchConfig
from showloom.llm.near_duplicates import find_near_duplicates
from showloom.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    assert_passes_through,
    collect_by_doc_id,
    documents,
    replace_words,
    edge_case_documents,
    generate_text,
    read_rows,
    texts,
    with_clashing_columns,
)
from tests.support import assert_rows, connected_components, force_partitions


def _shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def _brute_force(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    """Compute the expected ``(doc_id, n_shingles, component_id, kept)`` for each row."""
    shingle_sets = [_shingles(text) for _, text in rows]

    def find_neighbors(n: int) -> list[int]:
        overlaps = [len(shingle_sets[n] & other) for other in shingle_sets]
        union_sizes = [
            len(shingle_sets[n]) + len(other) - overlap
            for other, overlap in zip(shingle_sets, overlaps)
        ]
        return [
            m
            for m, overlap in enumerate(overlaps)
            if overlap and 100 * overlap >= threshold_pct * union_sizes[m]
        ]

    expected = []
    for members in connected_components(range(len(rows)), find_neighbors):
        component_id = min(rows[n][0] for n in members)
        expected += [
            (rows[n][0], len(shingle_sets[n]), component_id, rows[n][0] == component_id)
            for n in members
        ]
    return expected


def _assert_matches_brute_force(
    spark, doc_texts: list[str], search: SimilaritySearchConfig
) -> None:
    result_df = find_near_duplicates(texts(spark, doc_texts).coalesce(2), search)
    expected = _brute_force(list(enumerate(doc_texts)), round(100 * search.threshold))
    assert_rows(
        result_df.select("doc_id", "n_shingles", "component_id", "kept"), expected
    )


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_components_match_brute_force(spark, corpora, tables):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_rows(corpora[tables], "documents")
    ]
    assert_rows(near_duplicate_groups(spark, corpora[tables]), _brute_force(rows, 85))


def test_matches_pairs_at_threshold_but_not_below(spark):
    originals = [generate_text(seed, 104) for seed in range(400)]
    prefixes = [
        " ".join(text.split()[: 89 - seed % 2]) for seed, text in enumerate(originals)
    ]
    with force_partitions(spark, 3):
        result_df = find_near_duplicates(
            texts(spark, originals + prefixes), SimilaritySearchConfig(threshold=0.85)
        )
        component_ids = collect_by_doc_id(result_df, "component_id")[400:]
    assert component_ids == [seed + 400 * (seed % 2) for seed in range(400)]


def test_grouping_is_transitive_and_short_texts_form_one_shingle(spark):
    words = generate_text(0, 400).split()
    overlapping_texts = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 10)
    ]
    short_texts = ["One two", "one\n TWO ", "two one", "É", "é", "", "", None]
    _assert_matches_brute_force(
        spark, overlapping_texts + short_texts, SimilaritySearchConfig()
    )


def test_oversized_nodes_do_not_drop_matches(spark):
    rng = random.Random(1)
    base_text = generate_text(0, 120)
    template = generate_text(1, 60)
    near_duplicates = [replace_words(base_text, position) for position in range(120)]
    borderline = [
        replace_words(base_text, *rng.sample(range(120), 3)) for _ in range(6)
    ]
    templated = [f"{template} {generate_text(seed, 25)}" for seed in range(2, 60)]
    doc_texts = (
        near_duplicates
        + borderline
        + templated
        + [replace_words(text, 70) for text in templated[:9]]
    )
    _assert_matches_brute_force(
        spark, doc_texts + [base_text] * 50, SimilaritySearchConfig(node_limit=40)
    )


def test_deeper_trees_and_higher_recall_require_more_trees():
    search = SimilaritySearchConfig(recall=0.99)
    num_trees = search.trees_to_add([])
    assert (
        search.miss_chance([3] * num_trees)
        <= 0.01
        < search.miss_chance([3] * (num_trees - 1))
    )
    assert (
        search.trees_to_add([1] * num_trees) == 0 < search.trees_to_add([9] * num_trees)
    )
    assert (
        SimilaritySearchConfig(recall=0.9999).trees_to_add([])
        > num_trees
        > SimilaritySearchConfig(threshold=1).trees_to_add([])
    )


def test_extra_columns_pass_through(spark):
    docs_df = with_clashing_columns(
        documents(spark, edge_case_documents()).coalesce(2), "kept"
    )
    assert_passes_through(find_near_duplicates(docs_df), len(edge_case_documents()))
