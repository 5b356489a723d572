"""Tests for weighted hash tree sharding: distribution, limited rebalancing and contiguous slots."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from showloom.llm.queries import shard_assignments
from showloom.llm.sharding import (
    assign_shards,
    build_uniform_topology,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    assert_passes_through,
    documents,
    edge_case_documents,
    read_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, assert_same_rows, force_partitions

NUM_KEYS = 40_000


def _topology(shard_1_weight: float) -> dict:
    east = {"a": {0: 1, 1: shard_1_weight}, "b": {2: 2, 3: 0}}
    return {"east": east, "west": {"a": {4: 1, 5: 1}, "b": {6: 4}}}


def _count_shard_moves(spark, old_topology, new_topology) -> Counter:
    shard_columns = (
        shard_for_key(F.col("id"), topology)
        for topology in (old_topology, new_topology)
    )
    return Counter(map(tuple, spark.range(NUM_KEYS).select(*shard_columns).collect()))


def test_rows_are_distributed_by_weight_and_move_only_to_upweighted_subtrees(spark):
    move_counts = _count_shard_moves(spark, _topology(1), _topology(3))
    shard_sizes = Counter(before for before, _ in move_counts.elements())
    for shard, weight in enumerate([1, 1, 2, 0, 1, 1, 4]):
        assert shard_sizes[shard] == pytest.approx(NUM_KEYS * weight / 10, rel=0.05)
    reassignments = {
        (before, after) for before, after in move_counts if before != after
    }
    assert reassignments == {(0, 1), (2, 0), (2, 1)} | {
        (w, e) for w in (4, 5, 6) for e in (0, 1, 2)
    }


def test_adding_region_moves_proportional_share_only_to_new_shard(spark):
    move_counts = _count_shard_moves(
        spark, build_uniform_topology(8), build_uniform_topology(9)
    )
    assert {after for before, after in move_counts if before != after} == {8}
    assert sum(move_counts[before, 8] for before in range(8)) == pytest.approx(
        NUM_KEYS / 9, rel=0.05
    )


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_all_documents_are_assigned_contiguous_slots(spark, corpora, tables):
    assignments = shard_assignments(spark, corpora[tables]).collect()
    docs = read_rows(corpora[tables], "documents")
    encoded = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in docs]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in encoded
    ]
    assert_same_rows([row[:4] for row in assignments], expected)
    for shard, row_count in Counter(row.shard for row in assignments).items():
        assert sorted(row.slot for row in assignments if row.shard == shard) == list(
            range(row_count)
        )
    assert all(
        0 <= row.shard < 8 and row.grown_shard in (row.shard, 8) for row in assignments
    )


def test_slots_are_independent_of_partitioning_and_shards_round_trip(spark, tmp_path):
    docs_df = documents(spark, edge_case_documents())
    expected = assign_shards(docs_df, build_uniform_topology(3)).collect()
    with force_partitions(spark):
        write_shards(
            assign_shards(docs_df.repartition(4), build_uniform_topology(3)),
            str(tmp_path / "shards"),
        )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.select(*docs_df.columns, "shard", "slot"), expected)


def test_extra_columns_pass_through(spark):
    docs_df = with_clashing_columns(
        documents(spark, edge_case_documents()), "shard", "slot"
    )
    assert_passes_through(
        assign_shards(docs_df, build_uniform_topology(8)), len(edge_case_documents())
    )


@pytest.mark.parametrize(
    "racks", [{}, {"a": {0: -1, 1: 2}}, {"a": {0: 1}, "b": {0: 1}}]
)
def test_rejects_invalid_topology(spark, racks):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), {"east": racks})
