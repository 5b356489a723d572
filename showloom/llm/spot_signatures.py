"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008) using only DataFrame functions.

Stop words are frequent in prose and rare in menus and advertisements. A *spot signature* combines a
stop word (the anchor) with a chain of the content words that follow it, and a text's fingerprint is
the set of its signatures. Similar sets must have similar lengths, so sets are partitioned by length
and Jaccard similarity is computed only for pairs that pass the length filter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.llm.rows import join_results, column, row_key
from showloom.operators.graphs import relabel, with_connected_components
from showloom.operators.joins import fan_out_join, skew_join, with_group_aggregates
from showloom.sources.scratch import materialize

# Articles, prepositions, conjunctions and auxiliaries of English, French, German and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be by for from had has have in is it of on that the this to was were with
    au aux dans de des du en est et la le les pour que qui sur un une
    als auf das dem den der die ein eine für ist mit nicht sich und von zu
    con del el es las los no para por se una y
    """.split())
NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"

# Tolerance on the bounds, so that rounding never prunes a pair exactly at the threshold.
EPSILON = 1e-9


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), body)[0]


@dataclass(frozen=True)
class SpotSigs:
    """Near-duplicate detector with configurable signature extraction and similarity threshold.

    A chain has ``chain_length`` content words, sampled with a stride of ``spot_distance``.
    """

    common_words: Sequence[str] = STOP_WORDS
    spot_distance: int = 2
    chain_length: int = 3
    threshold: float = 0.8

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.spot_distance, self.chain_length) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and chains need a length"
            )

    def signatures(self, text: Column) -> Column:
        """Return a text's sorted, distinct 64-bit signatures, ignoring case and punctuation.

        The start of the text is also an anchor, and chains are truncated at the end of the text.
        If there are no stop words, every word is an anchor. A text with no words is hashed into a
        single signature, so null and empty texts need no special handling downstream.
        """

        def extract_signatures(words: Column) -> Column:
            def anchor_position(word: Column, pos: Column) -> Column:
                return F.when(word.isin(*self.common_words), pos)

            parts = F.struct(
                F.array_compact(F.transform(words, anchor_position)).alias("anchors"),
                F.filter(words, lambda word: ~word.isin(*self.common_words)).alias(
                    "content"
                ),
            )
            hashes = _bind_once(
                parts, lambda x: hash_chains(words, x["anchors"], x["content"])
            )
            return F.when(F.size(words) > 0, hashes).otherwise(
                F.array(F.xxhash64(full_text))
            )

        def hash_chains(words: Column, anchors: Column, content: Column) -> Column:
            def hash_chain(anchor: Column, start: Column) -> Column:
                offsets = range(self.spot_distance - 1, chain_span, self.spot_distance)
                return F.xxhash64(
                    anchor, *(F.get(content, start + offset) for offset in offsets)
                )

            # The n-th anchor (0-based) is preceded by n stop words and pos - n content words.
            anchor_chains = F.transform(
                anchors, lambda pos, n: hash_chain(words[pos], pos - n)
            )
            fallback_chains = F.transform(
                content, lambda word, pos: hash_chain(word, pos + 1)
            )
            chains = F.when(F.size(anchors) > 0, anchor_chains).otherwise(
                fallback_chains
            )
            return F.concat(F.array(hash_chain(F.get(content, 0), F.lit(0))), chains)

        full_text = F.coalesce(text, F.lit(""))
        chain_span = self.spot_distance * self.chain_length
        words = F.array_remove(F.split(F.lower(full_text), NON_WORD_PATTERN), "")
        return F.sort_array(F.array_distinct(_bind_once(words, extract_signatures)))

    def partition(self, length: Column) -> Column:
        """Return a set's length partition. Matching sets are in the same or adjacent partitions."""
        width = max(-math.log(self.threshold), 0.01) + EPSILON
        return F.floor(F.log(length) / width).cast("int")

    def _lengths_allow(self, length: Column, other: Column) -> Column:
        is_adjacent = F.abs(self.partition(length) - self.partition(other)) <= 1
        ratio_ok = F.least(length, other) >= F.greatest(length, other) * (
            self.threshold - EPSILON
        )
        return is_adjacent & ratio_ok

    def matches(self, left: Column, right: Column) -> Column:
        """Return whether two fingerprints meet the threshold, applying the length filter first."""
        is_candidate = self._lengths_allow(F.size(left), F.size(right))
        return F.when(
            is_candidate, jaccard_similarity(left, right) >= self.threshold
        ).otherwise(False)

    def _index(self, sets: DataFrame) -> DataFrame:
        """Build an inverted index of each set's rarest signatures, in two length partitions.

        Prefix filtering indexes one more signature than a matching set could be missing, so two
        matching sets always share the ``bucket`` of their rarest common signature. The other set
        then lacks all ``rarer`` signatures, which gives an upper bound (``longest``) on its length.
        """
        postings = sets.select(
            "set", "length", F.explode("signatures").alias("signature")
        )
        frequencies = postings.groupBy("signature").agg(F.count("*").alias("holders"))
        frequencies = materialize(frequencies.filter("holders > 1"), "holders")
        shared_postings = skew_join(postings, frequencies, "signature")
        by_frequency = F.sort_array(F.collect_list(F.struct("holders", "signature")))[
            "signature"
        ]
        ranked = shared_postings.groupBy("set", "length").agg(
            by_frequency.alias("shared")
        )

        length = F.col("length")
        n_rarer = F.col("rarer")
        min_similarity = self.threshold - EPSILON
        n_unshared = (length - F.size("shared")).alias("unshared")
        ranked = ranked.select("*", n_unshared)
        exploded = ranked.select("set", length, "unshared", F.posexplode("shared"))
        exploded = exploded.withColumn("rarer", F.col("unshared") + F.col("pos"))
        max_length = F.floor((length - n_rarer) / min_similarity - n_rarer).alias(
            "longest"
        )
        partition = self.partition(length)
        bucket = F.explode(
            F.array(F.xxhash64("col", partition), F.xxhash64("col", partition + 1))
        )
        prefixes = exploded.filter(length - n_rarer >= length * min_similarity)
        return prefixes.select(
            bucket.alias("bucket"), "set", length, n_rarer, max_length
        )

    def _confirmed(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the candidate pairs (``a``, ``b``) that meet the similarity threshold."""
        pairs = pairs.select("a", "b").filter("a != b").distinct()
        for side in "ab":
            pairs = skew_join(
                pairs, sets.select("set", "signatures").toDF(side, f"of_{side}"), side
            )
        matched_pairs = pairs.filter(self.matches(F.col("of_a"), F.col("of_b")))
        return materialize(matched_pairs.select("a", "b"), "links")

    def _components(self, sets: DataFrame) -> DataFrame:
        """Return each ``set`` with its ``key`` and its connected ``component`` in the match graph.

        A bucket's pivot is its most representative member, the one with the fewest rarer
        signatures. Comparing every member with it connects near-duplicates in linear time.
        """
        index = materialize(self._index(sets), "index")
        nodes = sets.select("set", "key")
        pivot = F.min(F.struct("rarer", "set", "length"))
        candidates = with_group_aggregates(index, "bucket", pivot=pivot)
        candidates = candidates.filter(
            self._lengths_allow(F.col("length"), F.col("pivot.length"))
        )
        edges = self._confirmed(
            candidates.selectExpr("pivot.set AS a", "set AS b"), sets
        )
        components = materialize(
            with_connected_components(nodes, "set", edges, jvm_only=True), "components"
        )

        labels = components.select("set", "component")
        labelled_index = materialize(skew_join(index, labels, "set"), "index")
        edges = self._confirmed(_find_candidate_pairs(labelled_index), sets)
        component_edges = relabel(relabel(edges, "a", labels), "b", labels)
        subcomponents = components.withColumnRenamed("component", "part")
        merged = with_connected_components(
            subcomponents, "part", component_edges, jvm_only=True
        )
        return materialize(merged.drop("part"), "components")

    def classes(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add each document's ``fingerprint`` and ``class_id``, the minimum id in its component.

        The search is exact. Null ids sort first, and null and empty texts form one class.
        """
        key = row_key(id_col, text_col)
        signatures = self.signatures(column(text_col))
        fingerprints = materialize(
            docs.select(key.alias("key"), signatures.alias("signatures")), "spots"
        )
        fingerprints = fingerprints.withColumn("set", digest(F.col("signatures")))
        sets = fingerprints.groupBy("set").agg(F.min("key"), F.first("signatures"))
        sets = sets.toDF("set", "key", "signatures").withColumn(
            "length", F.size("signatures")
        )
        components = self._components(materialize(sets, "sets"))
        canonical_keys = with_group_aggregates(
            components, "component", first=F.min("key")
        ).drop("key")
        members = skew_join(
            fingerprints.select("key", "set").distinct(), canonical_keys, "set"
        )
        results = members.selectExpr(
            "key", "set AS fingerprint", "first.id AS class_id"
        )
        return join_results(docs, key, results)


def _find_candidate_pairs(labelled_index: DataFrame) -> DataFrame:
    """Find candidate pairs (``a``, ``b``) that share a bucket but are in different components.

    Members with the same component and length bounds form a cell, and cells are pruned before their
    members are paired. The shorter set must satisfy its own length bound, which prunes entire
    groups whose members each differ slightly too much from a common template.
    """
    members = labelled_index.select(
        "bucket", F.struct("length", "component", "longest").alias("x"), "set"
    )
    cells = materialize(members.select("bucket", "x").distinct(), "cells")
    spans_components = F.min("x.component") != F.max("x.component")
    cells = with_group_aggregates(
        cells, "bucket", cells=F.count("*"), is_split=spans_components
    )
    cells = cells.filter("is_split").drop("is_split")
    shorter = cells.filter("x.length <= x.longest")
    longer = cells.withColumnRenamed("x", "y")
    cell_pairs = fan_out_join(shorter, longer, "bucket", "cells").filter(
        "x < y AND x.component != y.component AND y.length <= x.longest AND x.length <= y.longest"
    )
    left_expanded = skew_join(
        cell_pairs, members.toDF("bucket", "x", "a"), ["bucket", "x"]
    )
    return skew_join(left_expanded, members.toDF("bucket", "y", "b"), ["bucket", "y"])


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints, from 0 to 1."""
    total_size = F.size(left) + F.size(right)
    intersection = F.array_intersect(left, right)
    return _bind_once(
        F.size(intersection), lambda overlap: overlap / (total_size - overlap)
    )


def digest(signatures: Column) -> Column:
    """Return a fingerprint's 32-character MD5 hex digest. Equal sets have equal digests."""
    return F.md5(signatures.cast("string"))
