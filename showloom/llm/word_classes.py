"""Word classes by exchange clustering (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998).

Each word is moved to the class that maximises the corpus likelihood under a class bigram model. The
most frequent words, the *anchors*, define the classes and affect each other, so they are reassigned
sequentially until convergence, using a fixed-size bigram table aggregated over all texts. Other
words are too infrequent to change a class, so their exchange step runs in parallel on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.llm.blocks import (
    Columns,
    buffers_to_binary,
    binary_to_buffers,
    count_cells,
    iter_blocks,
    map_batches,
    lengths_to_offsets,
)
from showloom.llm.words import Words, split_words
from showloom.operators.frames import constant_rows

# Two classes are reserved: end of text, and words too rare to cluster.
END, RARE, FIXED = 0, 1, 2

# Each block yields one row per distinct word, so larger blocks reduce shuffle volume.
COUNTING_BLOCK_BYTES = 6 << 20


@dataclass(frozen=True)
class ClusteringConfig:
    """The number of classes and anchor words, and the minimum count for a word to be clustered."""

    classes: int = 32
    anchors: int = 1000
    min_count: int = 3

    def __post_init__(self):
        if not 1 <= self.classes <= 256 - FIXED:
            raise ValueError(f"classes must be between 1 and {256 - FIXED}")

    @property
    def alphabet(self) -> int:
        """The total number of classes, including the reserved ones."""
        return self.classes + FIXED


def tokenize(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts into words."""
    return split_words(pc.ascii_lower(texts))


def append_end_tokens(token_values: np.ndarray, words: Words) -> np.ndarray:
    """Insert ``END`` after each text in an array of per-token values."""
    return np.insert(token_values, np.cumsum(words.counts), END)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(num_classes)[assignments]
    return membership.T @ bigrams @ membership


def run_exchange_clustering(bigrams: np.ndarray, num_classes: int) -> np.ndarray:
    """Assign each word in a bigram table to a class so that no single move raises the likelihood."""
    anchor_ids = np.arange(FIXED, len(bigrams))
    assignments = np.concatenate(
        [[END, RARE], FIXED + anchor_ids % (num_classes - FIXED)]
    )
    class_bigrams = count_class_bigrams(bigrams, assignments, num_classes)

    def update_counts(
        word_class: int, left: np.ndarray, right: np.ndarray, self_count: float
    ) -> None:
        class_bigrams[:, word_class] += left
        class_bigrams[word_class] += right
        class_bigrams[word_class, word_class] += self_count

    def compute_gains(
        left: np.ndarray, right: np.ndarray, self_count: float
    ) -> np.ndarray:
        diagonal = class_bigrams.diagonal()
        sizes = class_bigrams.sum(axis=1) + left
        deltas = _n_log_n(class_bigrams + right) + _n_log_n(class_bigrams.T + left)
        deltas -= _n_log_n(class_bigrams) + _n_log_n(class_bigrams.T)
        np.fill_diagonal(
            deltas, _n_log_n(diagonal + left + right + self_count) - _n_log_n(diagonal)
        )
        return deltas.sum(axis=1) - 2 * (
            _n_log_n(sizes + right.sum() + self_count) - _n_log_n(sizes)
        )

    converged = False
    while not converged:
        converged = True
        for word in anchor_ids:
            current_class, self_count = assignments[word], bigrams[word, word]
            left = np.bincount(assignments, bigrams[:, word], num_classes)
            right = np.bincount(assignments, bigrams[word], num_classes)
            left[current_class] -= self_count
            right[current_class] -= self_count
            update_counts(current_class, -left, -right, -self_count)
            gain = compute_gains(left, right, self_count)
            best_class = FIXED + gain[FIXED:].argmax()
            if (
                gain[best_class] - gain[current_class]
                > 1e-9 * abs(gain[current_class]) + 1e-9
            ):
                assignments[word], converged = best_class, False
            update_counts(assignments[word], left, right, self_count)
    return assignments


def _anchor_counts(texts: DataFrame, config: ClusteringConfig) -> dict[str, int]:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches, block_bytes=COUNTING_BLOCK_BYTES):
            words = tokenize(block["text"])
            yield {"word": words.vocabulary, "count": np.bincount(words.codes)}

    block_counts = map_batches(texts, count_words, "word string, count long")
    counts = block_counts.groupBy("word").agg(F.sum("count").alias("count"))
    ranked = counts.filter(F.col("count") >= config.min_count).orderBy(
        F.desc("count"), "word"
    )
    return dict(ranked.limit(config.anchors).collect())


def _anchor_indices(words: Words, anchors: pa.Array) -> np.ndarray:
    """Map each vocabulary word to its bigram table row, or to ``RARE`` if it is not an anchor."""
    return (
        pc.index_in(words.vocabulary, anchors).fill_null(RARE - FIXED).to_numpy()
        + FIXED
    )


def _extract_contexts(
    texts: DataFrame, anchors: pa.Array, assignments: np.ndarray
) -> DataFrame:
    """Return the left and right context classes of non-anchor tokens, by block and ``word``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches, block_bytes=COUNTING_BLOCK_BYTES):
            words = tokenize(block["text"])
            classes = assignments[_anchor_indices(words, anchors)].astype(np.uint8)[
                words.codes
            ]
            sequence = append_end_tokens(classes, words)
            non_anchors = np.flatnonzero(classes == RARE)
            by_word = non_anchors[np.argsort(words.codes[non_anchors])]
            positions = by_word + words.rows[by_word]
            neighbours = np.stack(
                [sequence[positions - 1], sequence[positions + 1]], axis=1
            ).ravel()
            counts = np.bincount(words.codes[non_anchors])
            yield {
                "word": words.vocabulary.take(np.flatnonzero(counts)),
                "sides": buffers_to_binary(
                    neighbours, lengths_to_offsets(2 * counts[counts > 0])
                ),
            }

    return map_batches(texts, extract, "word string, sides binary")


def _assign_word_classes(
    contexts: DataFrame, class_bigrams: np.ndarray, min_count: int
) -> DataFrame:
    """Return each word's count and best class. An infrequent word's gain is linear in its contexts."""
    num_classes = len(class_bigrams)
    smoothed = np.hstack([class_bigrams.T, class_bigrams]) + 0.5
    log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))[FIXED:].T

    def classify_words(words: pa.Array, context_counts: np.ndarray) -> Columns:
        counts = context_counts.sum(axis=1) // 2
        classes = np.full(len(words), RARE)
        eligible = counts >= min_count
        classes[eligible] = FIXED + (context_counts[eligible] @ log_probs).round(
            6
        ).argmax(axis=1)
        return {"word": words, "count": counts, "word_class": classes}

    def classify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        last_word = last_counts = None
        for block in iter_blocks(batches, "sides"):
            words, (neighbours, offsets) = block[
                "word"
            ].dictionary_encode(), binary_to_buffers(block["sides"])
            word_ids = np.repeat(
                words.indices.to_numpy().astype(np.int64), np.diff(offsets)
            )
            cells = (
                2 * word_ids + np.arange(len(neighbours)) % 2
            ) * num_classes + neighbours
            context_counts = np.bincount(
                cells, minlength=2 * num_classes * len(words.dictionary)
            )
            context_counts = context_counts.reshape(-1, 2 * num_classes)
            if last_word is not None and last_word[0] == words.dictionary[0]:
                context_counts[:1] += last_counts
            elif last_word is not None:
                yield classify_words(last_word, last_counts)
            yield classify_words(words.dictionary[:-1], context_counts[:-1])
            last_word = words.dictionary[-1:]
            last_counts = context_counts[-1:]
        if last_word is not None:
            yield classify_words(last_word, last_counts)

    by_word = contexts.repartition("word").sortWithinPartitions("word")
    return map_batches(
        by_word, classify_partition, "word string, count long, word_class int"
    )


def learn_lexicon(
    texts: DataFrame, config: ClusteringConfig = ClusteringConfig()
) -> DataFrame:
    """Return each ``word`` in the non-null ``text`` column with its ``count`` and ``word_class``."""
    counts = _anchor_counts(texts, config)
    anchors = pa.array(list(counts), pa.string())
    size = len(counts) + FIXED

    def get_bigram_indices(block: pa.RecordBatch) -> np.ndarray:
        words = tokenize(block["text"])
        sequence = append_end_tokens(
            _anchor_indices(words, anchors)[words.codes], words
        )
        return np.roll(sequence, 1) * size + sequence

    bigrams = count_cells(texts, get_bigram_indices, size * size).reshape(size, size)
    assignments = run_exchange_clustering(bigrams, config.alphabet)
    class_bigrams = count_class_bigrams(bigrams, assignments, config.alphabet)
    non_anchors = _assign_word_classes(
        _extract_contexts(texts, anchors, assignments), class_bigrams, config.min_count
    )
    anchor_rows = [
        {"word": word, "count": count, "word_class": word_class}
        for (word, count), word_class in zip(
            counts.items(), assignments[FIXED:].tolist()
        )
    ]
    schema = "word:string,count:bigint,word_class:int"
    return non_anchors.unionByName(
        constant_rows(texts.sparkSession, schema, anchor_rows)
    )
