"""Tests for physical plan properties that only matter at scale, checked on small data."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from showloom import TableFolder
from showloom.network import costars
from showloom.operators import joins, ordered, overlap
from showloom.session import changed_settings
from showloom.staging.titles import current_titles
from showloom.warehouse import integrity
from tests.support import assert_rows, force_partitions, physical_plan

# AQE's skewed-partition thresholds, scaled down for test data.
SMALL_SKEW = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def tables(spark, folders):
    return TableFolder(spark, folders["small"])


@pytest.fixture
def one_hot_key(spark):
    """Return 60,000 rows, a third of which have the same key."""
    return spark.range(0, 60_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "id"
    )


def _max_partition_fraction(df) -> float:
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toPandas()[
        "task"
    ]
    return partition_ids.value_counts(normalize=True).max()


def test_group_aggregates_spread_hot_key_across_partitions(spark, one_hot_key):
    with force_partitions(spark, 32), changed_settings(spark, SMALL_SKEW):
        totals = joins.with_group_aggregates(one_hot_key, "key", rows=F.count("*"))
        assert _max_partition_fraction(totals) < 0.1
        naive_join = one_hot_key.join(one_hot_key.groupBy("key").count(), "key")
        assert _max_partition_fraction(naive_join) > 0.3


def _count_rows_per_partition(df) -> list[int]:
    return [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("sizes", [(2000, 30), (30, 2000), (40, 50, 3, 20)])
def test_product_join_avoids_skew_under_default_settings(spark, sizes):
    dfs = [
        spark.range(-100, num_rows).selectExpr("least(id, 0) AS key", f"id AS side{n}")
        for n, num_rows in enumerate(sizes)
    ]
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined = joins.product_join(dfs, "key")
        assert _max_partition_fraction(joined) < 0.2
    assert joined.count() == joined.distinct().count() == math.prod(sizes) + 100


def test_fan_out_join_avoids_skew_under_default_settings(spark):
    left, right = (
        spark.range(3000).selectExpr("id DIV 3000 k", "3000 n", f"id {c}") for c in "ab"
    )
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        row_counts = _count_rows_per_partition(
            joins.fan_out_join(left, right, "k", "n")
        )
    assert sum(row_counts) == 3000**2 and max(row_counts) < sum(row_counts) / 4


def test_row_numbering_spreads_hot_key_across_partitions(spark, one_hot_key):
    with force_partitions(spark, 32):
        assert (
            _max_partition_fraction(
                ordered.with_group_row_numbers(one_hot_key, ["key"], ["id"], "n")
            )
            < 0.15
        )


def test_hot_show_and_actor_keys_do_not_cause_join_explosion(spark):
    """A self-join on either hot key would produce five billion pairs."""
    ids = spark.range(100_000)
    credits = (
        ids.selectExpr("'crowd' AS show_id", "'a' || id AS actor_id")
        .union(ids.selectExpr("'s' || id", "'narrator'"))
        .union(spark.range(2).selectExpr("'s0'", "'a' || id"))
    )
    assert_rows(costars.find_frequent_costars(credits), [("a0", "a1", 2, 1.0)])
    assert_rows(
        costars.find_related_shows(credits),
        [("crowd", 1, "s0", 2), ("s0", 1, "crowd", 2)],
    )


def test_two_shared_hub_actors_do_not_cause_join_explosion(spark):
    shows = spark.range(100_000, 200_000).selectExpr("'s' || id AS show_id")
    credits = shows.withColumn("actor_id", F.explode(F.lit(["one", "other"])))
    assert costars.find_related_shows(credits).count() == 5 * 100_000


def test_many_hub_actor_pairs_do_not_cause_join_explosion(spark, monkeypatch):
    join_row_counts = []

    def spy_fan_out_join(*args):
        joined = joins.fan_out_join(*args)
        join_row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(overlap, "fan_out_join", spy_fan_out_join)
    actor_pair_expr = "explode(array('a' || id % 40, 'b' || id % 40)) AS actor_id"
    credits = spark.range(40 * 2000).selectExpr("'s' || id AS show_id", actor_pair_expr)
    assert (
        costars.find_related_shows(credits).where("shared_actors = 2").count()
        == 5 * 40 * 2000
    )
    assert sum(join_row_counts) <= 40


def test_title_versions_are_pruned_before_shuffle(tables):
    plan = physical_plan(current_titles(tables["raw_titles"]))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_all_foreign_keys_are_checked_in_one_shuffle(tables):
    plan = physical_plan(integrity.find_foreign_key_violations(tables))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        9,
        1,
        0,
    )
