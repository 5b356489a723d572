"""Exact co-occurrence and set similarity joins that avoid generating every pair in a group.

The input is a DataFrame of (``member``, ``group``) rows: actors and their shows, or shows and their
actors. The joins use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): with each member's
groups sorted by ascending size, two members that share enough groups must share one of their
first few. The largest groups, which would generate too many pairs, then only need a lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showloom.operators.frames import union_all
from showloom.operators.joins import (
    ROWS_PER_SALT_BUCKET,
    fan_out_join,
    skew_join,
    with_group_aggregates,
)
from showloom.operators.ranking import top_per_group
from showloom.sources.scratch import materialize, materialize_with_count


def _with_group_sizes(memberships: DataFrame) -> DataFrame:
    """Deduplicate memberships, add each group's ``size`` and materialize the result."""
    with_sizes = with_group_aggregates(
        memberships.distinct(), "group", size=F.count("*")
    )
    return materialize(with_sizes, "sized")


def _collect_hubs(is_hub: Column) -> Column:
    """Aggregate a member's hubs (very large groups) into a sorted array."""
    return F.sort_array(F.collect_list(F.when(is_hub, F.col("group"))))


@dataclass(frozen=True)
class _PairSearch:
    """Finds pairs that share two or more groups, excluding pairs that share only hubs.

    Candidates come from a self-join that excludes each member's largest group. A pair that shares
    two groups matches on at least one, and the only shared group the join can miss is the smaller
    of the two members' largest groups.
    """

    sized: DataFrame
    side: str | None = None
    lowest: Sequence[str] = ()
    highest: Sequence[str] = ()
    hub_size: int | None = None

    @property
    def _is_hub(self) -> Column:
        return F.lit(False) if self.hub_size is None else F.col("size") > self.hub_size

    @property
    def _identity(self) -> list[str]:
        return ["member", self.side] if self.side else ["member"]

    def _meetings(self) -> DataFrame:
        """Return one row per pair and shared group, excluding hubs and either member's largest."""
        aggs = {"groups": F.count("*"), "largest": F.max(F.struct("size", "group"))}
        if self.hub_size is not None:
            aggs["hubs"] = _collect_hubs(self._is_hub)
        members = with_group_aggregates(self.sized, self._identity, **aggs)
        left = right = members.filter("size > 1 AND group != largest.group").filter(
            ~self._is_hub
        )
        if self.side:
            left = left.filter(F.col(self.side))
            right = right.filter(~F.col(self.side))
        member_struct = F.struct(*self._identity, *aggs)
        joined = fan_out_join(
            left.select(
                "group", "size", member_struct.alias("a"), *self.lowest, *self.highest
            ),
            right.select("group", "size", member_struct.alias("b")),
            "group",
            "size",
        )
        return joined.filter(
            "a.member != b.member" if self.side else "a.member < b.member"
        )

    def _candidates(self) -> DataFrame:
        """Return candidate pairs with a partial count (``counted``) and a membership to verify."""
        member_to_verify = F.expr("IF(a.largest < b.largest, b, a)")
        shared_hubs = (
            "0" if self.hub_size is None else "size(array_intersect(a.hubs, b.hubs))"
        )
        pair_cols = [
            F.col("a.member").alias("a"),
            F.col("b.member").alias("b"),
            F.col("a.groups").alias("a_groups"),
            F.col("b.groups").alias("b_groups"),
            F.expr(shared_hubs).alias("shared_hubs"),
            *(member_to_verify[column].alias(column) for column in self._identity),
            F.least("a.largest", "b.largest")["group"].alias("group"),
        ]
        min_max_aggs = [
            *(F.min(column).alias(column) for column in self.lowest),
            *(F.max(column).alias(column) for column in self.highest),
        ]
        return (
            self._meetings()
            .groupBy(pair_cols)
            .agg(F.count("*").alias("counted"), *min_max_aggs)
        )

    def pairs(self) -> DataFrame:
        """Verify each candidate's remaining membership; return pairs sharing two or more groups."""
        join_keys = [*self._identity, "group"]
        missed = F.col("missed")
        lookup = self.sized.filter(~self._is_hub).select(
            *join_keys, F.struct("size", *self.lowest, *self.highest).alias("missed")
        )
        shared_count = (
            F.col("counted") + F.col("shared_hubs") + missed.isNotNull().cast("int")
        )
        verified = skew_join(self._candidates(), lookup, join_keys, "left").select(
            "a",
            "b",
            shared_count.alias("shared"),
            "a_groups",
            "b_groups",
            *(F.least(column, missed[column]).alias(column) for column in self.lowest),
            *(
                F.greatest(column, missed[column]).alias(column)
                for column in self.highest
            ),
        )
        return verified.filter("shared >= 2")


def find_cooccurring_pairs(
    memberships: DataFrame,
    side: str | None = None,
    lowest: Sequence[str] = (),
    highest: Sequence[str] = (),
) -> DataFrame:
    """Return every pair of members ``a`` and ``b`` with two or more groups in common.

    ``shared`` counts the common groups; ``a_groups`` and ``b_groups`` are each member's total.
    ``a`` sorts before ``b``, unless ``side`` names a boolean column: then ``a`` comes from the
    rows where it is true and ``b`` from those where it is false. Group-level columns listed in
    ``lowest`` or ``highest`` are aggregated to their minimum or maximum over the shared groups.
    """
    return _PairSearch(_with_group_sizes(memberships), side, lowest, highest).pairs()


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    def make_pair(member: str, partner: str) -> Column:
        return F.struct(F.col(member).alias("member"), F.col(partner).alias("partner"))

    return pairs.select(
        F.inline(F.array(make_pair("a", "b"), make_pair("b", "a"))), "shared"
    )


def _top_hub_partners(members: DataFrame, top_n: int) -> DataFrame:
    """Return each member's top partner candidates, counting only shared ``hubs``.

    Members with the same hubs differ only by name, so the search runs over distinct hub sets.
    Each set is identified by its smallest member, stored in ``kind``.
    """
    members = materialize(
        with_group_aggregates(members, "hubs", kind=F.min("member")), "hub-sets"
    )
    hub_sets = members.filter("member = kind")
    overlaps = union_all(
        [
            _symmetrize_pairs(
                find_cooccurring_pairs(
                    hub_sets.selectExpr("member", "explode(hubs) AS group")
                )
            ),
            hub_sets.selectExpr("member", "member AS partner", "size(hubs) AS shared"),
        ]
    ).toDF("kind", "partner_kind", "shared")

    # Keep one extra row, since a member can be among the top partners of its own hub set.
    members = members.select("member", "kind")
    top_members = top_per_group(members, ["kind"], ["member"], top_n + 1).drop("place")
    candidates = skew_join(
        overlaps, top_members.toDF("partner", "partner_kind"), "partner_kind"
    )
    top_candidates = top_per_group(
        candidates, ["kind"], [F.desc("shared"), "partner"], top_n + 1
    )
    partners = skew_join(members, top_candidates, "kind").filter(
        F.col("member") != F.col("partner")
    )
    return partners.select("member", "partner", "shared")


def find_top_partners(
    memberships: DataFrame, top_n: int, hub_size: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return the ``top_n`` partners of each ``member``, ranked by the number of ``shared`` groups.

    Partners share at least two groups, and ties in ``place`` are broken by ascending ``partner``.
    Two very large groups can have too many members in common to enumerate all their pairs, so
    groups with more than ``hub_size`` members (hubs) are counted separately. ``hub_size`` affects
    only performance, not the result.
    """
    with_sizes = _with_group_sizes(memberships)
    is_hub = F.col("size") > hub_size
    hubs = (
        with_sizes.filter(is_hub)
        .groupBy("member")
        .agg(_collect_hubs(is_hub).alias("hubs"))
    )
    multi_hub_members, num_multi_hub = materialize_with_count(
        hubs.filter("size(hubs) >= 2"), "hub-sets"
    )
    partners = _symmetrize_pairs(_PairSearch(with_sizes, hub_size=hub_size).pairs())
    if num_multi_hub:
        partners = (
            union_all([partners, _top_hub_partners(multi_hub_members, top_n)])
            .groupBy("member", "partner")
            .agg(F.max("shared").alias("shared"))
        )
    return top_per_group(partners, ["member"], [F.desc("shared"), "partner"], top_n)


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets ``a`` < ``b`` with Jaccard ``similarity`` of at least ``threshold``.

    ``sets`` has a unique ``id`` and an array of distinct ``items``. Candidates are generated by
    joining on the rarest items only, then pruned with length and positional filters (Xiao, Wang,
    Lin and Yu, 2008) before their similarity is computed from the full sets.
    """
    numer = threshold.numerator
    denom = threshold.denominator
    sets = materialize(sets.select("id", "items"), "sets")
    items = sets.select(
        "id", F.size("items").alias("length"), F.explode("items").alias("item")
    )
    position = F.row_number().over(Window.partitionBy("id").orderBy("size", "item"))
    ranked = (
        with_group_aggregates(items, "item", size=F.count("*"))
        .withColumn("rest", F.col("length") - position + 1)
        .filter(F.col("size") > 1)
    )

    # ``rest`` is an upper bound on the overlap of two sets whose first common item is this one.
    max_overlap = F.col("rest")
    length = F.col("length")
    set_struct = F.struct("length", "id", "rest")
    probe_prefix = ranked.filter(max_overlap * denom >= length * numer)
    index_prefix = ranked.filter(max_overlap * (numer + denom) >= 2 * length * numer)
    scaled_min_overlap = (F.col("x.length") + F.col("y.length")) * numer
    candidates = (
        fan_out_join(
            probe_prefix.select("item", "size", set_struct.alias("x")),
            index_prefix.select("item", "size", set_struct.alias("y")),
            "item",
            "size",
        )
        .filter(
            (F.col("x") > F.col("y"))
            & (F.least("x.rest", "y.rest") * (numer + denom) >= scaled_min_overlap)
        )
        .select(
            F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")
        )
        .distinct()
    )

    pairs = skew_join(candidates, sets.toDF("a", "a_items"), "a")
    pairs = skew_join(pairs, sets.toDF("b", "b_items"), "b")
    intersection_size = F.size(F.array_intersect("a_items", "b_items"))
    union_size = F.size("a_items") + F.size("b_items") - intersection_size
    similar = pairs.filter(intersection_size * denom >= union_size * numer)
    return similar.select(
        "a", "b", (intersection_size / union_size).alias("similarity")
    )
