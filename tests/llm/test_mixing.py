"""Tests for source mixing by weighted fair queueing: targets, ordering and budget cutoff."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest

from showloom.llm.mixing import plan_mix, assign_cyclic_weights, apply_mix_plan
from showloom.llm.queries import source_mix
from tests.llm.corpus import (
    assert_passes_through,
    documents,
    edge_case_documents,
    read_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, frame, force_partitions

WEIGHTS_SCHEMA = "source string, weight double"


def _targets(sizes: Counter) -> dict:
    """Allocate 150% of the corpus by cyclic weights 5, 2, 1, capping each source at two epochs."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        budget_per_weight = (1.5 * sizes.total() - sum(capped_targets.values())) / (
            sum(weights.values()) or 1
        )
        over_cap = [
            source
            for source in weights
            if weights[source] * budget_per_weight > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_each_source_is_within_one_document_of_its_target(spark, corpora, tables):
    docs = read_rows(corpora[tables], "documents")
    sizes = Counter()
    sampled_sizes = Counter()
    source_by_doc = {
        (doc["doc_id"], len(split_words(doc["text"]))): doc["source"] for doc in docs
    }
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    mix_rows = source_mix(spark, corpora[tables]).collect()
    targets = _targets(sizes)
    assert len(mix_rows) == len(docs)
    for row in mix_rows:
        source = source_by_doc[row.doc_id, row.size]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= max(row.size for row in mix_rows)
        for s in targets
    )


def test_mix_is_proportionally_interleaved_and_independent_of_partitioning(spark):
    sources = ["hot"] * 300 + ["mid"] * 100 + ["rare"] * 10
    docs_df = documents(
        spark, [(n, "w " * 10, "en", source) for n, source in enumerate(sources)]
    )
    weights_df = frame(spark, WEIGHTS_SCHEMA, [("hot", 1), ("mid", 2), ("rare", 2)])
    with force_partitions(spark, 7):
        repartitioned_df = apply_mix_plan(
            plan_mix(docs_df.repartition(5), weights_df, budget_share=0.5, max_epochs=2)
        )
        mix_rows = sorted(
            repartitioned_df.select("mix_offset", "source", "doc_id").collect()
        )
    baseline_df = apply_mix_plan(
        plan_mix(docs_df, weights_df, budget_share=0.5, max_epochs=2)
    )
    assert_rows(baseline_df.select("mix_offset", "source", "doc_id"), mix_rows)

    assert [row.mix_offset for row in mix_rows] == list(range(0, 2050, 10))
    for source, target in (("rare", 20), ("hot", 185 / 3), ("mid", 370 / 3)):
        cumulative_counts = accumulate(row.source == source for row in mix_rows)
        assert all(
            abs(count - target * n / 205) < 2
            for n, count in enumerate(cumulative_counts, 1)
        )
    first_epoch = [row.doc_id for row in mix_rows if row.source == "mid"][:100]
    assert sorted(first_epoch) == list(range(300, 400)) != first_epoch


def test_large_budget_exhausts_weighted_sources_and_excludes_unweighted(spark):
    docs_df = documents(
        spark, [(1, "a b", "en", "x"), (2, "a", "en", "y"), (3, "a", "en", None)]
    )
    weights_df = frame(spark, WEIGHTS_SCHEMA, [("x", 1), ("y", 0), ("absent", 9)])
    plan_df = plan_mix(docs_df, weights_df, budget_share=10, max_epochs=3)
    expected = [(1, 6.0, [0, 2, 4]), (2, 0.0, []), (3, 0.0, [])]
    assert_rows(plan_df.select("doc_id", "target", "mix_offsets"), expected)


def test_extra_columns_pass_through(spark):
    docs_df = with_clashing_columns(
        documents(spark, edge_case_documents()), "SIZE", "target"
    )
    assert_passes_through(
        plan_mix(docs_df, assign_cyclic_weights(docs_df, [1])),
        len(edge_case_documents()),
    )
