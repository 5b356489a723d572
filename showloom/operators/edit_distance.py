"""Fuzzy joins on strings at edit distance 1: one inserted, deleted or substituted code point.

Such strings become equal when a code point is deleted from one of them, or from both at the same
position. Candidates are found by an equi-join on these *deletion variants*, so a common prefix or
first name cannot form a large block. They are then verified by Levenshtein distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showloom.operators.joins import skew_join
from showloom.session import shuffle_partitions

# Two hashes per variant. One is enough where a collision only adds a candidate to verify; both are
# used where it could displace a true match.
_VARIANT_HASH_COLUMNS = ("variant_high", "variant_low")


def _deletion_variants(texts: DataFrame, side: str) -> DataFrame:
    """Hash each string (``cut`` = 0) and each variant with the code point at ``cut`` deleted.

    The source string is also identified by hash, so row size is independent of string length. The
    input is repartitioned first, since even a small file of names explodes into many variants.
    """
    text, position = F.col("text"), F.col("cut")
    repartitioned = texts.toDF("text").repartition(
        shuffle_partitions(texts.sparkSession), text
    )
    exploded = repartitioned.withColumn("hash", F.xxhash64(text)).withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length(text)))
    )
    variant = F.when(position == 0, text).otherwise(
        F.overlay(text, F.lit(""), position, F.lit(1))
    )
    variants = exploded.withColumn("variant", variant).select(
        F.xxhash64("variant"), F.xxhash64(F.lit(1), "variant"), "hash", "cut"
    )
    return variants.toDF(*_VARIANT_HASH_COLUMNS, f"{side}_hash", f"{side}_cut")


def _verify_candidates(
    candidates: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Resolve candidate hashes to strings ``a`` and ``b`` and keep the pairs at edit distance 1."""
    pairs = candidates.select("a_hash", "b_hash").distinct()
    for side, texts in (("a", left), ("b", right)):
        hashed = texts.toDF(side).withColumn(f"{side}_hash", F.xxhash64(side))
        pairs = skew_join(pairs, hashed, f"{side}_hash")
    return pairs.filter(F.levenshtein("a", "b", 1) == 1).select("a", "b")


def one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Find all pairs ``a``, ``b`` one edit apart. Each input is one column of distinct strings."""
    a_position = F.col("a_cut")
    b_position = F.col("b_cut")
    is_substitution = (a_position == b_position) & (a_position > 0)
    is_insert_or_delete = (a_position == 0) != (b_position == 0)
    # Force a sort-merge join: Spark sizes the variants by their input and might broadcast them.
    candidates = skew_join(
        _deletion_variants(left, "a").hint("merge"),
        _deletion_variants(right, "b"),
        _VARIANT_HASH_COLUMNS[0],
    )
    return _verify_candidates(
        candidates.filter(is_substitution | is_insert_or_delete), left, right
    )


def one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return enough edges ``a``, ``b`` to connect all distinct strings linked by single edits.

    Strings that share a variant are not joined pairwise. Each links to the variant itself if it is
    in the input, or else to one string with the same deletion position. These strings differ from
    the variant by one code point, so their number is bounded by the alphabet, not the table size.
    """
    exact_match_hash = F.min(F.when(F.col("a_cut") == 0, F.col("a_hash"))).over(
        Window.partitionBy(*_VARIANT_HASH_COLUMNS)
    )
    same_position_hash = F.min("a_hash").over(
        Window.partitionBy(*_VARIANT_HASH_COLUMNS, "a_cut")
    )
    candidates = _deletion_variants(texts, "a").withColumn("b_hash", exact_match_hash)
    candidates = candidates.withColumn(
        "b_hash", F.coalesce("b_hash", same_position_hash)
    )
    return _verify_candidates(candidates.filter("a_hash != b_hash"), texts, texts)
