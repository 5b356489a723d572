"""Hierarchical weighted hash sharding (CRUSH; Weil, Brandt, Miller and Maltzahn, 2006).

Each row is routed from the root to a region, a rack and a shard. At each level, every child hashes
its path and the row's id into an exponential variate with its weight as the rate, and the child
with the smallest value is selected. Selection is therefore proportional to weight. Since a child's
value is independent of its siblings, a row never moves between two subtrees with unchanged weights.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.functions.literals import typed_literal
from showloom.llm.rows import column, restore_columns, with_working_columns
from showloom.operators.ordered import with_group_row_numbers

# Region name -> rack name -> shard id -> weight.
Topology = Mapping[str, Mapping[str, Mapping[int, float]]]

LEVEL_TYPE = "array<array<struct<path:string,weight:double,node:int>>>"


def build_uniform_topology(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> Topology:
    """Build a topology of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    also moves some rows from other regions to that region's existing shards.
    """
    regions: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(n_shards):
        region, rack = divmod(shard // shards_per_rack, racks_per_region)
        regions.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[
            shard
        ] = 1.0
    return regions


def _build_topology_levels(topology: Topology) -> list[list[list[dict]]]:
    """Return the positive-weight nodes at each level, grouped by parent node."""
    regions, racks, shards = [[]], [], []

    def add_child(siblings: list[dict], path: tuple, weight: float, node: int) -> None:
        if weight > 0:
            siblings.append({"path": repr(path), "weight": weight, "node": node})

    for region, region_racks in topology.items():
        region_weight = sum(sum(rack.values()) for rack in region_racks.values())
        add_child(regions[0], (region,), region_weight, len(racks))
        racks.append([])
        for rack, shard_weights in region_racks.items():
            add_child(
                racks[-1], (region, rack), sum(shard_weights.values()), len(shards)
            )
            shards.append([])
            for shard, weight in shard_weights.items():
                if not weight >= 0:
                    raise ValueError(f"shard {shard} has the weight {weight}")
                add_child(shards[-1], (region, rack, shard), weight, shard)
    shard_ids = [shard["node"] for rack in shards for shard in rack]
    if not shard_ids or len(set(shard_ids)) < len(shard_ids):
        raise ValueError(
            "a topology needs shards of positive weight, each with its own number"
        )
    return [regions, racks, shards]


def shard_for_key(key: Column, topology: Topology, seed: int = 0) -> Column:
    """Return the shard for a key. Keys are hashed as strings, and null is a valid key."""

    def score_child(child: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), child["path"], key.cast("string")), 12
        )
        score = -F.log((bits + 0.5) / 2**52) / child["weight"]
        return F.struct(score.alias("wait"), child["node"].alias("node"))

    node = F.lit(0)
    for level in _build_topology_levels(topology):
        node = F.array_min(
            F.transform(typed_literal(level, LEVEL_TYPE)[node], score_child)
        )["node"]
    return node


def assign_shards(
    docs: DataFrame, topology: Topology, *, seed: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index per shard in pseudorandom order.

    For a given seed, the shard depends only on the id and the topology. Rows with equal ids,
    including nulls, share a shard but get distinct slots, with ties broken by their other columns.
    Slots are numbered by range, so a large shard can be split across as many tasks as needed.
    """
    key = column(id_col)
    sharded = with_working_columns(
        docs,
        shard=shard_for_key(key, topology, seed),
        draw=F.xxhash64(F.lit(seed), key.cast("string")),
        tie_break=F.xxhash64(F.struct("*").cast("string")),
    )
    numbered = with_group_row_numbers(sharded, ["shard"], ["draw", "tie_break"], "slot")
    return restore_columns(
        numbered.withColumn("slot", F.col("slot") - 1), docs, ["shard", "slot"]
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write sharded rows to a new directory as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
