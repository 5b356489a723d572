"""Quality filters that remove per-host boilerplate lines and reject documents with too little text.

Menus, footers and license lines recur across a host's documents. Lines are normalized and hashed,
and the distinct documents containing each hash are counted per host. Lines above the thresholds are
removed, and documents that lose too much text are rejected. Only hashes are counted and joined, and
counts are pre-aggregated within each task, so a hot host or line cannot overload a single task.
Near duplicates share lines, so one document per group is exempt from losing those lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.llm.blocks import Columns, with_computed_columns
from showloom.llm.near_duplicates import find_near_duplicates
from showloom.llm.rows import (
    join_results,
    column,
    join_with_prefilter,
    row_key,
    sanitize_text,
)
from showloom.llm.words import Words, combine_hashes, split_words
from showloom.operators.joins import skew_join, with_group_aggregates
from showloom.sources.scratch import materialize, materialize_with_count

# Characters that indicate markup or spam.
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
# Lines with at most this many words repeat by chance, and more often on larger hosts.
SHORT_LINE_WORDS = 2
DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing lines and rejecting documents."""

    # Remove a line found in more than this many of a host's documents, regardless of host size.
    max_line_documents: int = 5
    # Lines of up to ``SHORT_LINE_WORDS`` words must also exceed this share of the host's documents.
    max_line_share: float = 0.005
    # Minimum words per document, both before and after line removal.
    min_words: int = 10
    max_repeated_percent: int = 20
    max_removed_percent: int = 50


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a window occurring more than once in it."""
    starts, hashes = words.windows(REPEAT_WINDOW)
    per_text_hashes = combine_hashes(hashes, words.rows[starts])
    _, window_ids, window_counts = np.unique(
        per_text_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[window_counts[window_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return np.bincount(words.rows[is_repeated], minlength=len(words.counts))


def _compute_line_stats(text: str) -> tuple[list[tuple[int, int, int]], int]:
    """Return (line number, hash, word count) for each non-blank line, and the duplicate line count."""
    line_stats, distinct_lines = [], set()
    for line_number, line in enumerate(text.split("\n")):
        if words := line.lower().encode().translate(DIGITS_AS_ZERO).split():
            line_stats.append(
                (
                    line_number,
                    xxhash.xxh3_64_intdigest(b" ".join(words)) - 2**63,
                    len(words),
                )
            )
            distinct_lines.add(line)
    return line_stats, len(line_stats) - len(distinct_lines)


def _compute_metrics(blocks: Iterator[pa.Array]) -> Iterator[Columns]:
    for texts in blocks:
        words = split_words(texts)
        line_stats, duplicate_counts = zip(*map(_compute_line_stats, texts.to_pylist()))
        symbol_counts = pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        yield {
            "n_words": words.counts,
            "word_chars": words.total(pc.utf8_length(words.vocabulary).to_numpy()),
            "n_symbols": words.total(symbol_counts.to_numpy()),
            "n_dup_lines": duplicate_counts,
            "n_repeat_words": _count_repeated_words(words),
            "lines": line_stats,
        }


def _find_repeated_lines(
    metrics: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return every occurrence of a line whose per-host ``documents`` count exceeds ``allowed``."""
    lines = metrics.select("key", "host", "n_words", "base_failed", F.inline("lines"))
    doc_count = F.count_distinct("key.content")
    host_counts = metrics.groupBy("host").agg(doc_count.alias("host_documents"))
    line_counts = lines.groupBy("host", "hash", "words").agg(
        doc_count.alias("documents")
    )
    line_counts = line_counts.filter(F.col("documents") > thresholds.max_line_documents)
    is_short = F.col("words") <= SHORT_LINE_WORDS
    short_line_limit = F.when(
        is_short, F.col("host_documents") * thresholds.max_line_share
    )
    max_documents = F.greatest(
        F.lit(thresholds.max_line_documents), short_line_limit
    ).alias("allowed")
    frequent_lines = skew_join(line_counts, host_counts, "host").select(
        "host", "hash", "documents", max_documents
    )
    frequent_lines = materialize(
        frequent_lines.filter("documents > allowed"), "frequent-lines"
    )
    return materialize(
        skew_join(lines, frequent_lines, ["host", "hash"]), "repeated-lines"
    )


def _sum_line_words(lines: Column) -> Column:
    return F.aggregate(
        lines, F.lit(0).cast("long"), lambda total, line: total + line["words"]
    )


def _fails_after_removal(lines: Column, thresholds: QualityThresholds) -> Column:
    total_words = F.col("n_words")
    removed_words = _sum_line_words(lines)
    exceeds_removal_limit = (
        100 * removed_words > thresholds.max_removed_percent * total_words
    )
    return (removed_words > 0) & (
        (total_words - removed_words < thresholds.min_words) | exceeds_removal_limit
    )


def _group_rejected_duplicates(
    rows: DataFrame, repeated_lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Map each ``content`` rejected only by line removal to its canonical near duplicate, ``first``."""
    removed_lines = F.collect_set(F.struct("number", "words")).alias("gone")
    grouped_by_content = repeated_lines.filter("NOT base_failed").groupBy(
        "key.content", "n_words"
    )
    rejected = grouped_by_content.agg(F.min("key").alias("key"), removed_lines).filter(
        _fails_after_removal(F.col("gone"), thresholds)
    )
    rejected_keys, num_rejected = materialize_with_count(
        rejected.select("key"), "depleted"
    )
    rejected_docs = join_with_prefilter(
        rejected_keys, rows, "key", num_rejected
    ).dropDuplicates(["key"])
    rejected_docs = materialize(
        rejected_docs.select("*", F.col("key.content").alias("doc_id")),
        "depleted-texts",
    )
    components = find_near_duplicates(rejected_docs).select(
        "key", "host", "component_id"
    )
    duplicate_groups = with_group_aggregates(
        materialize(components, "copies"),
        ["host", "component_id"],
        first=F.min("key")["content"],
    )
    return duplicate_groups.select("key.content", "first")


def _find_lines_to_remove(
    repeated_lines: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Return the sorted lines to remove (``gone``) for each affected ``key``.

    The canonical document of a near-duplicate group keeps a line that is within its threshold when
    each group counts as one document. Its other lines are flagged ``mostly_own`` if the group
    accounts for most of the documents that contain them.
    """
    repeated_lines = repeated_lines.withColumn("content", F.col("key.content"))
    group_lines = skew_join(repeated_lines, duplicate_groups, "content")
    group_lines = group_lines.groupBy("host", "hash", "documents", "allowed", "first")
    group_lines = group_lines.agg(F.count_distinct("content").alias("copies")).filter(
        "copies > 1"
    )
    group_lines = materialize(group_lines, "copied-lines")
    exemptions = with_group_aggregates(
        group_lines, ["host", "hash"], surplus=F.sum(F.col("copies") - 1)
    )
    exemptions = exemptions.selectExpr(
        "first AS content",
        "hash",
        "documents - surplus <= allowed AS own",
        "2 * copies > documents AS mostly_own",
    )
    line = F.struct("number", "words", F.expr("mostly_own IS TRUE").alias("mostly_own"))
    removed_lines = skew_join(
        repeated_lines, exemptions, ["content", "hash"], "left"
    ).filter("own IS NOT TRUE")
    return removed_lines.groupBy("key").agg(
        F.sort_array(F.collect_set(line)).alias("gone")
    )


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Add each document's full-text quality metrics, lines to remove and ``kept`` flag.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in five-word windows that repeat
    within the text). ``base_failed`` flags texts that are null, empty, too short or too repetitive.
    ``removed_lines`` holds zero-based line numbers and ``removed_words`` their total word count.
    ``depleted`` flags documents that line removal leaves too short or strips of too much text.

    Lines are compared after lowercasing, collapsing whitespace and normalizing digits; blank lines
    are retained. Identical texts count as one document per host, so copies and duplicate rows do
    not cause each other's lines to be removed. Among near duplicates that would cause each other
    to be rejected, the one with the lowest id per host keeps the lines specific to the group. Null
    is treated as a separate host.
    """
    key = row_key(id_col, host_col, text_col)
    host_hash = F.xxhash64(column(host_col))
    rows = docs.select(
        key.alias("key"), host_hash.alias("host"), sanitize_text(text_col).alias("text")
    )
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    schema += ", lines array<struct<number:int,hash:bigint,words:int>>"
    metrics = with_computed_columns(rows, F.col("text"), _compute_metrics, schema).drop(
        "text"
    )
    total_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeated_percent * total_words
    )
    metrics = metrics.withColumn(
        "base_failed", (total_words < thresholds.min_words) | is_repetitive
    )
    metrics = materialize(metrics, "measures")

    repeated_lines = _find_repeated_lines(metrics, thresholds)
    removals = _find_lines_to_remove(
        repeated_lines, _group_rejected_duplicates(rows, repeated_lines, thresholds)
    )
    unique_docs = metrics.select("key", *METRIC_COLUMNS, "base_failed").dropDuplicates(
        ["key"]
    )
    candidate_lines = F.coalesce("gone", F.array())
    boilerplate_lines = F.filter(candidate_lines, lambda line: ~line["mostly_own"])
    evaluated_docs = unique_docs.join(removals, "key", "left")
    evaluated_docs = evaluated_docs.withColumn(
        "gone",
        F.when(
            _fails_after_removal(candidate_lines, thresholds), boilerplate_lines
        ).otherwise(candidate_lines),
    )
    fails_after_removal = _fails_after_removal(F.col("gone"), thresholds)
    results = evaluated_docs.select(
        "key",
        *METRIC_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & ~fails_after_removal).alias("kept"),
        F.col("gone.number").alias("removed_lines"),
        _sum_line_words(F.col("gone")).alias("removed_words"),
        fails_after_removal.alias("depleted"),
    )
    return join_results(docs, key, results)


def apply_quality_filter(
    evaluated_docs: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with their ``removed_lines`` stripped."""

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    # Pass the split text as a lambda argument so it is split once rather than once per line.
    cleaned_text = F.transform(
        F.array(F.split(column(text_col), "\n")), join_remaining_lines
    )[0]
    is_unchanged = F.size("removed_lines") == 0
    return evaluated_docs.filter("kept").withColumn(
        text_col, F.when(is_unchanged, column(text_col)).otherwise(cleaned_text)
    )
