"""Group near-duplicate documents into connected components by word shingle similarity.

Documents with identical shingle sets are deduplicated first. Chosen Path trees then collect similar
sets into candidate groups of bounded size. Each group is compared within one task, first by sketch
and then, for close matches, by full shingle set. The task returns only enough edges to connect each
component, so pairs are never materialized, and texts are shuffled only to groups that need them.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from showloom.llm.blocks import (
    Columns,
    binary_to_buffers,
    iter_blocks,
    build_list_array,
    map_batches,
    lengths_to_offsets,
    with_computed_columns,
)
from showloom.llm.chosen_path import ChosenPathForest, SimilaritySearchConfig
from showloom.llm.rows import (
    join_results,
    join_with_prefilter,
    restore_columns,
    row_key,
    with_working_columns,
    sanitize_text,
)
from showloom.llm.shingles import (
    SKETCH_TOKENS,
    find_connected_components,
    compute_minhash,
    meets_jaccard_threshold,
    compute_shingle_sets,
    count_sketch_matches,
)
from showloom.operators.frames import deduplicate_with_counts
from showloom.operators.graphs import with_connected_components
from showloom.operators.joins import skew_join, with_group_aggregates
from showloom.operators.ranking import top_per_group
from showloom.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

SHINGLES_PER_WEIGHT = 1000


def _compute_signatures(blocks: Iterator[pa.Array], width: int) -> Iterator[Columns]:
    for texts in blocks:
        sets = compute_shingle_sets(texts, width)
        tokens, sketches = compute_minhash(sets)
        yield {
            "set": [xxh3_128_digest(shingles) for shingles in sets],
            "n_shingles": [len(shingles) for shingles in sets],
            "tokens": map(np.ndarray.tobytes, tokens),
            "sketch": map(np.ndarray.tobytes, sketches),
        }


def _compare_sketches(
    members: pa.StructArray, offsets: list[int], search: SimilaritySearchConfig
) -> Iterator[np.ndarray]:
    sketches = binary_to_buffers(members.field("sketch"))[0].reshape(-1, SKETCH_TOKENS)
    min_matches = search.least_agreement()
    return (
        count_sketch_matches(sketches[start:end]) >= min_matches
        for start, end in pairwise(offsets)
    )


def _compare_texts(
    members: pa.StructArray, offsets: list[int], search: SimilaritySearchConfig
) -> Iterator[np.ndarray]:
    blocks = iter_blocks([pa.RecordBatch.from_struct_array(members)])
    sets = (
        shingles
        for block in blocks
        for shingles in compute_shingle_sets(block["text"], search.shingle_words)
    )
    threshold = Fraction(search.threshold).limit_denominator()
    for start, end in pairwise(offsets):
        yield meets_jaccard_threshold(list(islice(sets, end - start)), threshold)


def _explode_groups(groups: DataFrame) -> DataFrame:
    """Explode each distinct ``group`` into one row per member ``set``."""
    return groups.distinct().selectExpr(
        "xxhash64(members) AS group", "explode(members) AS set"
    )


def _split_into_components(
    members: DataFrame, compare_col: str, compare_fn
) -> DataFrame:
    """Split each group into connected components under ``compare_fn``, each as sorted ``members``."""

    def split_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            entries = batch["entries"].flatten()
            offsets = lengths_to_offsets(
                pc.list_value_length(batch["entries"])
            ).tolist()
            matrices = zip(offsets, compare_fn(entries, offsets))
            components = [
                start + component
                for start, adjacency in matrices
                for component in find_connected_components(adjacency)
            ]
            if components:
                sets = entries.field("set").take(np.concatenate(components))
                yield {
                    "members": build_list_array(
                        sets, [len(component) for component in components]
                    )
                }

    entries = F.sort_array(F.collect_set(F.struct("set", compare_col))).alias("entries")
    return map_batches(
        members.groupBy("group").agg(entries), split_groups, "members array<binary>"
    )


def _verify_candidates(
    groups: DataFrame, sets: DataFrame, texts: DataFrame, search: SimilaritySearchConfig
) -> DataFrame:
    """Return edges that connect the verified matches within each candidate group."""
    with_sketches = skew_join(
        _explode_groups(groups), sets.select("set", "sketch"), "set"
    )
    sketch_components = _split_into_components(
        with_sketches, "sketch", partial(_compare_sketches, search=search)
    )
    components, metrics = materialize_with_metrics(
        sketch_components, "groups", sets=F.sum(F.size("members"))
    )
    if metrics["sets"]:
        with_keys = skew_join(
            _explode_groups(components), sets.select("set", "key"), "set"
        )
        with_texts = join_with_prefilter(with_keys, texts, "key", metrics["sets"])
        text_components = _split_into_components(
            with_texts, "text", partial(_compare_texts, search=search)
        )
        components = materialize(text_components, "groups")
    return components.selectExpr("members[0] AS a", "explode(members) AS b").filter(
        "a != b"
    )


def _assign_components(texts: DataFrame, search: SimilaritySearchConfig) -> DataFrame:
    signature_fn = partial(_compute_signatures, width=search.shingle_words)
    schema = "set binary, n_shingles long, tokens binary, sketch binary"
    signatures = with_computed_columns(texts, F.col("text"), signature_fn, schema).drop(
        "text"
    )
    signatures = materialize(signatures, "sketches")

    grouped_by_set = signatures.filter("n_shingles > 0").groupBy(
        "set", "n_shingles", "tokens", "sketch"
    )
    weight = 1 + F.col("n_shingles") / SHINGLES_PER_WEIGHT
    sets = materialize(
        grouped_by_set.agg(F.min("key").alias("key")).withColumn("weight", weight),
        "sets",
    )
    edges = ChosenPathForest(
        sets, search, partial(_verify_candidates, sets=sets, texts=texts, search=search)
    ).links()

    components = materialize(
        with_connected_components(sets.select("set", "key"), "set", edges), "components"
    )
    canonical_keys = with_group_aggregates(
        components, "component", first=F.min("key")
    ).select("set", "first")
    rows = deduplicate_with_counts(
        signatures.select("key", "set", "n_shingles"), "n_rows"
    )
    canonical_key = F.coalesce("first", "key")
    return skew_join(rows, canonical_keys, "set", "left").select(
        "key",
        "n_shingles",
        canonical_key["id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("kept"),
        "n_rows",
    )


def find_near_duplicates(
    docs: DataFrame,
    search: SimilaritySearchConfig = SimilaritySearchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each document's ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    Every link is verified on the full sets. A component is identified by its smallest document id
    (nulls first), and that document is kept; if several rows share the id, only those with one
    particular text are kept. ``n_rows`` counts rows with the same id and text. A null, empty or
    blank text has no shingles, is never linked and is kept.
    """
    key = row_key(id_col, text_col)
    texts = docs.select(key.alias("key"), sanitize_text(text_col).alias("text"))
    assignments = materialize_with_cleanup(
        docs.sparkSession, partial(_assign_components, texts, search), "components"
    )
    return join_results(docs, key, assignments)


def deduplicate_components(
    labeled_docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return exactly one row per ``find_near_duplicates`` component, even with duplicate rows."""
    retained_rows = labeled_docs.filter("kept")
    duplicate_rows = with_working_columns(
        retained_rows.filter("n_rows > 1"),
        key=row_key(id_col, text_col),
        tie_break=F.xxhash64(F.struct("*").cast("string")),
    )
    deduplicated = restore_columns(
        top_per_group(duplicate_rows, ["key"], ["tie_break"], 1), retained_rows, []
    )
    return retained_rows.filter("n_rows = 1").union(deduplicated)
