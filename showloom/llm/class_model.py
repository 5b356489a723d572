"""Score texts with a class-based n-gram language model (Brown et al., 1992).

A token's probability is P(class | preceding classes) * P(word | class). The lexicon of words,
counts and classes is a table that grows with the corpus. Its most frequent words, which would be
hot keys in a join, are looked up in a size-bounded broadcast; all other words are joined. This
split does not affect the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.llm.blocks import (
    Columns,
    buffers_to_binary,
    binary_to_buffers,
    count_cells,
    iter_blocks,
    build_list_array,
    map_batches,
    lengths_to_offsets,
    with_computed_columns,
)
from showloom.llm.ngrams import ngram_cells, smooth_ngram_counts
from showloom.llm.rows import join_results, select_most_frequent, row_key, sanitize_text
from showloom.llm.word_classes import (
    COUNTING_BLOCK_BYTES,
    END,
    RARE,
    ClusteringConfig,
    learn_lexicon,
    tokenize,
    append_end_tokens,
)
from showloom.operators.joins import skew_join
from showloom.sources.scratch import materialize

# Additive smoothing applied to every word count, including that of the unknown-word token.
PSEUDOCOUNT = 0.5
SMOOTHING_STRENGTH = 100.0
LOOKUP_BYTES = 16 << 20


def _lookup_frequent_words(rows: DataFrame, frequent_words: pa.Table) -> DataFrame:
    """Compute each text's ``classes`` and frequent-word totals, listing other words in ``pending``."""
    broadcast_lexicon = rows.sparkSession.sparkContext.broadcast(
        frequent_words.combine_chunks()
    )

    def lookup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        lexicon = broadcast_lexicon.value
        classes = np.append(lexicon["word_class"].to_numpy(), RARE).astype(np.uint8)
        log_counts = np.log10(
            np.append(lexicon["count"].to_numpy(), 0) / PSEUDOCOUNT + 1
        )
        for block in iter_blocks(batches, block_bytes=COUNTING_BLOCK_BYTES):
            words = tokenize(block["text"])
            lexicon_indices = (
                pc.index_in(words.vocabulary, lexicon["word"]).fill_null(-1).to_numpy()
            )
            miss_indices = np.flatnonzero(lexicon_indices[words.codes] < 0)
            positions = (
                miss_indices
                - lengths_to_offsets(words.counts)[words.rows[miss_indices]]
            )
            pending = pa.StructArray.from_arrays(
                [positions, words.vocabulary.take(words.codes[miss_indices])],
                ["position", "word"],
            )
            miss_counts = np.bincount(words.rows[miss_indices], minlength=len(block))
            sequence = append_end_tokens(classes[lexicon_indices][words.codes], words)
            yield {
                "classes": buffers_to_binary(
                    sequence, lengths_to_offsets(words.counts + 1)
                ),
                "known": words.counts - miss_counts,
                "count_logs": words.total(log_counts[lexicon_indices]),
                "pending": build_list_array(pending, miss_counts),
                "key": block["key"],
                "training": block["training"],
            }

    schema = (
        f"{_sequence_schema(rows)}, pending array<struct<position:int,word:string>>"
    )
    return map_batches(rows, lookup_batches, schema)


def _sequence_schema(rows: DataFrame) -> str:
    key_type = rows.schema["key"].dataType.simpleString()
    return f"key {key_type}, training boolean, classes binary, known long, count_logs double"


def _fill_pending_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in iter_blocks(batches, "classes"):
        matches, row_indices = (
            block["found"].flatten(),
            pc.list_parent_indices(block["found"]).to_numpy(),
        )
        position, word_class, count = (field.to_numpy() for field in matches.flatten())
        classes, offsets = binary_to_buffers(block["classes"])
        classes = classes.copy()
        classes[offsets[row_indices] + position] = word_class
        log_count_sums = np.bincount(
            row_indices, np.log10(count / PSEUDOCOUNT + 1), len(block)
        )
        yield {
            "classes": buffers_to_binary(classes, offsets),
            "known": block["known"].to_numpy()
            + np.bincount(row_indices, minlength=len(block)),
            "count_logs": block["count_logs"].to_numpy() + log_count_sums,
            "key": block["key"],
            "training": block["training"],
        }


def _build_class_sequences(
    rows: DataFrame, lexicon: DataFrame, lookup_bytes: int
) -> DataFrame:
    """Encode each text as one class byte per token, with its ``known`` word count and ``count_logs``.

    ``count_logs`` sums log10(smoothed word count / smoothed unseen-word count) over the words.
    """
    frequent_words = select_most_frequent(
        lexicon, "count", F.octet_length("word") + 16, lookup_bytes
    ).toArrow()
    partial_sequences = _lookup_frequent_words(rows, frequent_words).withColumn(
        "row", F.monotonically_increasing_id()
    )
    partial_sequences = materialize(partial_sequences, "classes")
    matches = skew_join(
        partial_sequences.select("row", F.inline("pending")), lexicon, "word"
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("position", "word_class", "count"))
    )
    matches_by_row = matches.groupBy("row").agg(sorted_matches.alias("found"))
    joined = partial_sequences.drop("pending").join(matches_by_row, "row", "left")
    with_matches = joined.withColumn("found", F.coalesce("found", F.array()))
    return materialize(
        map_batches(with_matches, _fill_pending_classes, _sequence_schema(rows)),
        "classes",
    )


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    clustering: ClusteringConfig = ClusteringConfig(),
    *,
    order: int = 3,
    lookup_bytes: int = LOOKUP_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fit a model on rows where ``training`` is true (all by default) and score each full text.

    Tokens are the ASCII-lowercased words plus an end token; a null or empty text has only the end
    token. Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score``
    (log10 probability), ``perplexity`` and ``base_score`` (a unigram baseline). Both models add
    0.5 to every word count and reserve 0.5 for an unseen word. Duplicate rows each contribute to
    training. If there are no training rows, every token is unseen.
    """
    key = row_key(id_col, text_col)
    is_training = F.lit(True) if training is None else training
    rows = docs.select(
        key.alias("key"),
        is_training.alias("training"),
        sanitize_text(text_col).alias("text"),
    )
    lexicon = materialize(
        learn_lexicon(rows.filter("training").select("text"), clustering), "words"
    )
    sequences = _build_class_sequences(rows, lexicon, lookup_bytes)

    alphabet_size = clustering.alphabet
    ngram_counts = count_cells(
        sequences.filter("training").select("classes"),
        lambda block: ngram_cells(
            binary_to_buffers(block["classes"])[0], alphabet_size, order
        ),
        alphabet_size**order,
        "classes",
    )
    token_counts = ngram_counts.reshape(-1, alphabet_size).sum(axis=0)
    vocab_sizes = np.zeros(alphabet_size)
    for word_class, num_words in lexicon.groupBy("word_class").count().collect():
        vocab_sizes[word_class] = num_words
    vocab_sizes[END] = token_counts[END] > 0
    vocab_sizes[RARE] += 1
    class_normalizers = token_counts / PSEUDOCOUNT + vocab_sizes
    transition_probs = smooth_ngram_counts(
        ngram_counts, alphabet_size, SMOOTHING_STRENGTH
    ).reshape(-1, alphabet_size)
    ngram_log_probs = np.log10(
        transition_probs / np.maximum(class_normalizers, 1)
    ).ravel()

    def sum_class_log_probs(blocks: Iterator[pa.Array]) -> Iterator[Columns]:
        for block in blocks:
            classes, offsets = binary_to_buffers(block)
            log_probs = ngram_log_probs[ngram_cells(classes, alphabet_size, order)]
            yield {
                "n_tokens": np.diff(offsets),
                "class_logs": np.add.reduceat(log_probs, offsets[:-1]),
            }

    class_scores = with_computed_columns(
        sequences,
        F.col("classes"),
        sum_class_log_probs,
        "n_tokens long, class_logs double",
    )
    log_count_sum = F.col("count_logs") + math.log10(
        token_counts[END] / PSEUDOCOUNT + 1
    )
    score = log_count_sum + F.col("class_logs")
    scores = class_scores.dropDuplicates(["key"]).select(
        "key",
        "n_tokens",
        (F.col("known") + int(vocab_sizes[END])).alias("n_known"),
        F.lit(int(token_counts.sum())).cast("long").alias("train_tokens"),
        (log_count_sum - F.col("n_tokens") * math.log10(class_normalizers.sum())).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )
    return join_results(docs, key, scores)
