"""Generic DataFrame operator tests, checked against literal rows and plain Python results."""

from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showloom.functions.missing import NAN_MARKERS
from showloom.operators import bridges, cleaning, constraints, flatten, joins, ordered
from showloom.operators.ranking import latest_per_key, top_per_group
from tests.support import assert_rows, frame, force_partitions


def test_clean_text_nulls_nan_markers_then_replaces_line_breaks_then_trims(spark):
    rows = [(NAN_MARKERS[0], 1), (" a\r\nb\n", 2), ("\n", 3), (f" {NAN_MARKERS[1]}", 4)]
    cleaned = cleaning.clean_text(frame(spark, "text string, n int", rows))
    assert_rows(cleaned, [(None, 1), ("a b", 2), ("", 3), (NAN_MARKERS[1], 4)])


def test_trim_text_handles_special_characters_in_column_names(spark):
    df = spark.sql("SELECT ' a ' AS `x.y`, 1 AS n, ' b\t' COLLATE UTF8_LCASE AS `q``z`")
    trimmed = cleaning.trim_text(df)
    assert trimmed.columns == df.columns
    assert_rows(trimmed, [("a", 1, "b\t")])


def test_text_trimmer_works_in_reloaded_pipeline(spark, tmp_path):
    df = frame(spark, "title string", [("  The Reef ",)])
    stages = [cleaning.TextTrimmer(), Tokenizer(inputCol="title", outputCol="words")]
    Pipeline(stages=stages).fit(df).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    assert_rows(model.transform(df), [("The Reef", ["the", "reef"])])


def test_flatten_list_preserves_other_columns(spark):
    df = frame(
        spark, "array int, tags string", [(1, "a; b;a"), (1, "a; b;a"), (2, None)]
    )
    expected = [(1, "a; b;a", "a"), (1, "a; b;a", "b")]
    assert_rows(flatten.flatten_list(df, "tags", "tag", ";"), expected)
    with_empty = flatten.flatten_list(df, "tags", "tag", ";", keep_empty=True)
    assert_rows(with_empty, [*expected, (2, None, None)])
    assert_rows(flatten.distinct_items(df, "tags", "tags", ";"), [("a",), ("b",)])
    with pytest.raises(ValueError, match="hide"):
        flatten.flatten_list(df, "tags", "Tags")


def test_explode_range_crosses_block_boundaries(spark):
    limits = [1, flatten.NUMBERS_PER_BLOCK, flatten.NUMBERS_PER_BLOCK + 1]
    exploded = flatten.explode_range(frame(spark, "last int", zip(limits)), "last", "n")
    assert_rows(exploded, [(last, n) for last in limits for n in range(1, last + 1)])


@pytest.fixture
def items_and_members(spark):
    items = frame(
        spark, "id string, name string", [("s1", "Ann"), ("s1", "Ann"), ("s2", "Cy")]
    )
    members = frame(
        spark, "k string, name string", [("k1", "Ann"), ("k1", "Ann"), ("k2", "Bo")]
    )
    return items, members


@pytest.mark.parametrize(
    ("how", "unmatched"),
    [
        ("inner", []),
        ("left", [("s2", None)]),
        ("right", [(None, "k2")]),
        ("full", [("s2", None), (None, "k2")]),
    ],
)
def test_bridge_supports_inner_and_outer_joins(items_and_members, how, unmatched):
    items, members = items_and_members
    bridge = bridges.build_bridge(
        items.toDF("id", "item"), members, "id", "k", "item", "name", how
    )
    assert_rows(bridge, [("s1", "k1"), *unmatched])


@pytest.mark.parametrize("how", ["left_semi", "left_anti", "cross"])
def test_bridge_rejects_unsupported_join_types(items_and_members, how):
    with pytest.raises(ValueError, match="both sides"):
        bridges.build_bridge(*items_and_members, "id", "k", "name", how=how)


def test_key_lookup_keeps_all_matches_and_warns_on_unmatched_rows(items_and_members):
    items, members = items_and_members
    with pytest.warns(bridges.UnmatchedNames, match="1 rows"):
        keyed = bridges.KeyLookup(members, "name", "k").transform(items)
    assert_rows(keyed, [("s1", "Ann", "k1")] * 4 + [("s2", "Cy", None)])


def test_validate_schema_reports_all_mismatches(spark):
    expected = StructType.fromDDL("a int, b string")
    with pytest.raises(
        constraints.SchemaMismatch, match="a is string, not int; b is absent"
    ):
        constraints.validate_schema(frame(spark, "a string", []), expected)
    valid_df = frame(spark, "c int, b string, a int", [])
    assert constraints.validate_schema(valid_df, expected).columns == ["a", "b"]


def test_key_violations_distinguish_duplicates_from_conflicts(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "a"), (3, None), (None, "a")]
    violations = constraints.find_key_violations(
        frame(spark, "k int, v string", rows), ["k"]
    )
    assert_rows(violations, [(2, 2, 1), (3, 2, 2), (None, 1, 1)])


def test_null_join_keys_never_match(spark):
    df = frame(spark, "v int, k string", [(1, "a"), (2, "b"), (3, None)])
    other = frame(spark, "k string", [("a",), ("a",), (None,)])
    assert_rows(joins.matching(df, other, "k"), [(1, "a")])
    assert_rows(joins.anti_join(df, other, "k"), [(2, "b"), (3, None)])
    assert_rows(joins.find_new_keys(df.union(df), other, "k"), [("b",), (None,)])
    flagged = joins.flag_matching(df, other, "k", "known")
    assert_rows(flagged, [(1, "a", True), (2, "b", False), (3, None, False)])


def test_fan_out_join_emits_each_pair_once_across_partitions(spark):
    size = 3 * joins.ROWS_PER_SALT_BUCKET
    left, right = (
        spark.range(size).selectExpr("1 k", f"{size} size", f"id {c}") for c in "ab"
    )
    with force_partitions(spark, 16):
        pairs = joins.fan_out_join(left, right, "k", "size").withColumn(
            "t", F.spark_partition_id()
        )
        counts = pairs.agg(
            F.count("*"), F.count_distinct("a", "b"), F.count_distinct("t")
        ).first()
    assert counts[:2] == (size * size, size * size)
    assert counts[2] > 1


def test_latest_per_key_and_top_per_group(spark):
    rows = [("a", 1, 1), ("a", 2, 2), ("a", 2, 3), (None, 1, 4)]
    df = frame(spark, "k string, time int, id int", rows)
    assert_rows(latest_per_key(df, ["k"], ["time", "id"]), rows[2:])
    assert_rows(
        top_per_group(df, ["k"], ["id"], 2).select("id", "place"),
        [(1, 1), (2, 2), (4, 1)],
    )


@pytest.fixture
def skewed_rows():
    """Return unordered (group, id) rows, skewed towards one hot key and the null key."""
    rng = random.Random(2)
    groups = rng.choices(["hot", None, "a", "z"], weights=[10, 6, 1, 1], k=300)
    return list(zip(groups, rng.sample(range(-500, 500), 300)))


def _ids_by_group(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return {
        key: [row[1] for row in group]
        for key, group in groupby(sorted_rows, lambda row: row[0])
    }


@pytest.mark.parametrize("partitions", [1, 4, 13])
def test_row_numbers_do_not_depend_on_partitioning(spark, skewed_rows, partitions):
    expected = [
        (group, row_id, row_num)
        for group, ids in _ids_by_group(skewed_rows).items()
        for row_num, row_id in enumerate(ids, 1)
    ]
    with force_partitions(spark, partitions):
        df = frame(spark, "g string, id int", skewed_rows).repartition(partitions)
        assert_rows(ordered.with_group_row_numbers(df, ["g"], ["id"], "n"), expected)
        zero_based = [
            (group, row_id, row_num - 1) for group, row_id, row_num in expected if group
        ]
        assert_rows(
            ordered.with_sequential_index(df.dropna(), ["id"], "n", "g"), zero_based
        )


@pytest.mark.parametrize("min_hot_rows", [0, 1000])
def test_group_windows_span_partition_boundaries_and_empty_partitions(
    spark, skewed_rows, min_hot_rows
):
    def apply_windows(groups):
        filtered = groups.lag(F.col("id"), "before").transform(
            lambda df: df.filter("abs(id) > 400")
        )
        return filtered.row_number("n").lead(F.col("id"), "after")

    expected = []
    for group, ids in _ids_by_group(skewed_rows).items():
        filtered = [pair for pair in zip(ids, [None, *ids]) if abs(pair[0]) > 400]
        next_ids = [*(row_id for row_id, _ in filtered[1:]), None]
        expected += [
            (group, *pair, n + 1, next_ids[n]) for n, pair in enumerate(filtered)
        ]
    with force_partitions(spark, 9):
        df = frame(spark, "g string, id int", skewed_rows)
        assert_rows(
            ordered.apply_group_windows(df, ["g"], ["id"], apply_windows, min_hot_rows),
            expected,
        )
